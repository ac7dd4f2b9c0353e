"""Laws the jobs' results obey on the stored tables."""

import pytest
from pyspark.sql import functions as F

from wxarchive.plans import stations, wind


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/odd"


def test_inventory_counts_add_up(spark, tables_dir):
    inv = stations.inventory_summary(spark, tables_dir)
    assert inv.where((F.col("core_count") + F.col("other_count") != F.col("distinct_count")) | (F.col("core_count") > 5)).count() == 0


def test_wind_rose_shares_sum_to_one(spark, tables_dir):
    sums = wind.wind_rose(spark, tables_dir).groupBy("station_id").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_sample_split_is_disjoint_and_sized(spark, tables_dir):
    split = wind.season_sample_split(spark, tables_dir).collect()
    train = {r.sample_rank for r in split if r.split == "train"}
    test = {r.sample_rank for r in split if r.split == "test"}
    assert not (train & test) and len(train) == 300 and len(test) == 200
    assert sorted(train | test) == list(range(1, 501))


def test_hash_split_is_repeatable_and_near_its_fraction(spark, tables_dir):
    from wxarchive.operators import model

    features = wind.season_features(spark, tables_dir)
    a = model.hash_split(features).groupBy("split").count().collect()
    b = model.hash_split(features.repartition(5)).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    counts = {r.split: r["count"] for r in a}
    share = counts["test"] / (counts["test"] + counts["train"])
    assert 0.35 < share < 0.45
