"""The exact-but-pruned searches equal brute force on random inputs the tests build."""

import math
import random

import pytest

from wxarchive.operators import model


def hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def random_points(seed, n):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.1 and pts:  # co-located with an earlier station
            lat, lon = pts[rnd.randrange(len(pts))][1:]
        elif kind < 0.2:  # near the date line or a pole
            lat, lon = rnd.choice([(rnd.uniform(-5, 5), rnd.choice([179.99, -179.99])), (rnd.choice([89.9, -89.9]), rnd.uniform(-180, 180))])
        elif kind < 0.5:  # a dense cluster
            lat, lon = 45 + rnd.uniform(-0.05, 0.05), 7 + rnd.uniform(-0.05, 0.05)
        else:
            lat, lon = math.degrees(math.asin(rnd.uniform(-1, 1))), rnd.uniform(-180, 180)
        pts.append((f"ST{i:05d}", round(lat, 4), round(lon, 4)))
    return pts


def frame(spark, pts):
    return spark.createDataFrame(pts, "station_id string, latitude double, longitude double")


@pytest.mark.parametrize("seed,k", [(6, 1), (7, 3), (8, 5)])
def test_knn_equals_brute_force(spark, seed, k):
    rnd = random.Random(seed)
    train = [(float(rnd.randint(0, 40)), rnd.randint(1, 4)) for _ in range(120)]
    test = [(i, float(rnd.randint(-5, 45)), rnd.randint(1, 4)) for i in range(60)]
    tr = spark.createDataFrame(train, "value double, season int")
    te = spark.createDataFrame(test, "sample_rank int, value double, season int")
    got = {r.sample_rank: r.predicted for r in model.knn_classify(tr, te, k).collect()}
    for rank, v, _ in test:
        d = sorted(abs(t - v) for t, _ in train)
        kth = d[min(k, len(d)) - 1]
        votes = {}
        for t, s in train:
            if abs(t - v) <= kth:
                votes[s] = votes.get(s, 0) + 1
        assert got[rank] == min(votes, key=lambda s: (-votes[s], s))


def test_knn_with_one_outlying_value_equals_brute_force(spark):
    train = [(float(v * v % 1009), 1 + v % 4) for v in range(900)] + [(1e9, 2)]
    values = [-5.0, 0.0, 17.5, 500.0, 1008.0, 1e6, 2e9]
    tr = spark.createDataFrame(train, "value double, season int")
    got = {(r.q, r.k): r.predicted for r in model.knn_predict_values(tr, spark.createDataFrame([(v,) for v in values], "value double"), (1, 5)).collect()}
    for q in values:
        for k in (1, 5):
            kth = sorted(abs(v - q) for v, _ in train)[k - 1]
            near = [s for v, s in train if abs(v - q) <= kth]
            assert got[q, k] == max((1, 2, 3, 4), key=lambda s: (near.count(s), -s))


def test_knn_several_k_in_one_search_equals_one_at_a_time(spark):
    rnd = random.Random(9)
    train = [(float(rnd.randint(0, 30)), rnd.randint(1, 4)) for _ in range(80)]
    test = [(i, float(rnd.randint(-3, 33)), 1) for i in range(40)]
    tr = spark.createDataFrame(train, "value double, season int")
    te = spark.createDataFrame(test, "sample_rank int, value double, season int")
    both = {(r.sample_rank, r.k): r.predicted for r in model.knn_classify(tr, te, ks=(1, 3, 7)).collect()}
    for k in (1, 3, 7):
        single = {r.sample_rank: r.predicted for r in model.knn_classify(tr, te, k).collect()}
        assert all(both[(rank, k)] == p for rank, p in single.items())
