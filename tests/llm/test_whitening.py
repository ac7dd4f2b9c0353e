import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wxarchive.llm.jobs import whitened_embeddings
from wxarchive.llm.whitening import Moments, fit_whitening, identity_error, refined_eigenvectors, whiten


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (q * values) @ q.T, q


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(50, 1, 24),
        np.concatenate([[9, 5, 5, 5, 5 - 1e-7, 5 - 2e-7], np.linspace(2, 1, 8)]),  # equal and nearly equal ones
        np.concatenate([[1e6, 1e3], np.geomspace(1, 1e-4, 10)]),
        np.ones(6),
        np.zeros(4),
    ],
)
def test_eigenvectors_are_right_to_double_precision(values):
    a, _ = symmetric(values)
    a = (a + a.T) / 2
    found, x = refined_eigenvectors(a)
    x = x.astype(float)
    size = max(abs(values).max(), 1e-300)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 4e-15
    assert np.abs(a @ x - x * found.astype(float)).max() < 2e-15 * len(values) * size
    assert np.all(np.diff(found) <= 0) and np.allclose(found.astype(float), np.sort(values)[::-1], rtol=0, atol=1e-14 * size * len(values))


def test_separated_eigenvectors_equal_the_planted_ones():
    a, q = symmetric(np.linspace(50, 1, 24), 4)
    _, x = refined_eigenvectors((a + a.T) / 2)
    assert np.abs(np.abs(np.sum(x.astype(float) * q, axis=0)) - 1).max() < 1e-14


def test_whitened_table_against_one_machine(spark, scratch):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) / 20
    vectors[100:330] = vectors[100]  # one vector that a third of all rows hold
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [float("nan")] * 40), (902, [None] * 40), (903, []), (904, [1.0, 2.0]), (905, [float("inf")] * 40), rows[3]]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = whitened_embeddings(spark, scratch).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[3]])).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    assert len(got) == n * 32 and set(got["n"]) == {n} and set(got["vec_id"]) == set(range(700))
    exact = {i: sum(int(d) ** 2 for d in n * x[i].astype(object) - total) for i in range(700)}
    assert all(exact[i] == d for i, d in zip(got["vec_id"], got["deviation"], strict=True))
    centred = (n * x - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    own = centred @ directions[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    sign = np.sign(np.sum(wide * own[:700], axis=0))
    assert np.abs(wide * sign - own[:700]).max() < 1e-9
    share = got.drop_duplicates("component").sort_values("component")["explained"].to_numpy()
    assert np.allclose(share, values[::-1][:32] / values.sum(), rtol=1e-10)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-10


def test_vectors_without_rows_or_variance(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch).count() == 0
    same = spark.range(9).select("id", F.array(F.lit(0.1), F.lit(7.0)).alias("vector"), F.lit("own").alias("whitened"))
    fitted = fit_whitening(same)
    assert fitted.vectors.shape == (2, 0)
    found = whiten(same, fitted)
    assert found.columns == ["id", "vector", "whitened"] and found.first()["whitened"] == [] and identity_error(found) == 0
    line = spark.range(9).select(F.array(F.col("id").cast("double"), F.lit(7.0)).alias("vector"))
    assert whiten(line, fit_whitening(line)).agg(F.count_if(F.size("whitened") == 1)).first()[0] == 9


def test_deviations_are_exact_or_none():
    found = Moments(3_000_000_001, np.array([1e6, 1e6]), np.array([5.0, -7.0]), np.zeros((2, 2)))
    own = found.deviations(pa.array([[1_000_000, 1_000_001], [1_000_000, 1_000_000], [1_000_002, 1_000_000]]))
    assert own == [25 + (3_000_000_001 + 7) ** 2, 25 + 49, None]
