"""Approximate nearest neighbours by cross-polytope hashing, reranked exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.storage import saved


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def axis_scores(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How near each pseudo-rotated unit vector is to every signed axis: 2 x dimensions columns.

    A pseudo-rotation is three rounds of random signs and a Hadamard transform.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for signs in np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, size)):
        x = hadamard(x * signs)
    return np.concatenate([x, -x], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


#: Each bucket's rows are dealt into so many parts, and a query looks in all of them, so that a
#: crowded bucket isn't one task's work.
PARTS = 4


def _hashed(rows: DataFrame, tables: int, probes: int | None, seed: int, asks: bool) -> DataFrame:
    """A row for every table, probed bucket (``probes`` None: all) and part of each vector."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = _matrix(own.column("vector"))
                for table in range(tables):
                    scores = axis_scores(vectors, table, seed)
                    n = min(probes or scores.shape[1], scores.shape[1])
                    axes = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                    ids = own.column("id").to_numpy()[:, None, None]
                    part = np.arange(PARTS) if asks else ids % PARTS
                    bucket = (int(size) << 40) + (table << 32) + (part << 24) + axes[:, :, None]
                    out = own.take(pa.array(np.repeat(np.arange(len(axes)), bucket[0].size)))
                    bucket = bucket.ravel()
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array(bucket)], ["id", "vector", "bucket"])

    return rows.select("id", "vector").mapInArrow(dealt, "id long, vector array<double>, bucket long")


def _reranked(k: int):
    """Exact distances between the queries and the candidates of each bucket, which arrive in
    order of bucket, queries first: the ``k`` nearest of every batch, and all that tie."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, ids, queries = None, np.zeros(0, np.int64), np.zeros((0, 0))
        for batch in batches:
            keys = batch.column("bucket").to_numpy() * 2 + batch.column("candidate").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if start == stop:
                    continue
                own = batch.slice(start, stop - start)
                vectors, names = _matrix(own.column("vector")), own.column("id").to_numpy()
                if keys[start] % 2 == 0:
                    again = keys[start] // 2 == bucket
                    ids = np.concatenate([ids, names]) if again else names
                    queries = np.concatenate([queries, vectors]) if again else vectors
                    bucket = keys[start] // 2
                elif keys[start] // 2 == bucket:
                    for at in range(0, len(ids), 1024):
                        yield _nearest(ids[at : at + 1024], queries[at : at + 1024], names, vectors, k)

    return nearest


def _nearest(ids: np.ndarray, queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    squares = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
    if len(names) > k:
        last = np.partition(squares, k - 1, axis=1)[:, k - 1 : k]
        # The products round differently from the distance itself, so near ties stay in.
        q, c = np.nonzero(squares <= last + 1e-9 * (np.abs(last) + (queries**2).sum(1)[:, None]))
    else:
        q, c = np.indices(squares.shape).reshape(2, -1)
    distance = np.sqrt(((queries[q] - vectors[c]) ** 2).sum(1))
    return pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(names[c]), pa.array(distance)], ["query", "id", "score"])


def _search(queries: DataFrame, rows: DataFrame, k: int, tables: int, probes: int | None, seed: int) -> DataFrame:
    both = (
        _hashed(queries, tables, probes, seed, asks=True)
        .withColumn("candidate", F.lit(0))
        .unionByName(_hashed(rows, tables, 1, seed, asks=False).withColumn("candidate", F.lit(1)))
    )
    found = (
        both.repartition("bucket")
        .sortWithinPartitions("bucket", "candidate")
        .mapInArrow(_reranked(k), "query long, id long, score double")
        .distinct()
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def nearest_neighbours(
    rows: DataFrame,
    is_query,
    k: int = 10,
    tables: int = 8,
    probes: int = 8,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows, by Euclidean distance, of each row for which the condition
    ``is_query`` holds.

    Every vector is hashed in each of ``tables`` tables to the signed axis nearest to it after a
    pseudo-rotation. A query also looks at the next nearest axes, ``probes`` in all, and all that
    it meets is compared exactly, in double precision on the original vectors. A query that
    meets fewer than ``k`` others looks in every bucket of one table, which is all rows.

    Of equal vectors only the k + 1 smallest ids can be among the nearest, and equal queries
    share one search, so a vector that very many rows hold costs no more than another. Null
    and zero vectors and those with a null, infinite or undefined component take no part.
    Vectors are only compared with those of their own length. Ties go to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the distance.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (
        rows.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .where("id is not null and vector is not null")
        .where(finite & F.exists("vector", lambda x: x != 0))
        .withColumn("same", F.xxhash64("vector"))
    )
    equal = Window.partitionBy("same").orderBy("id")
    stored = saved(usable.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1), "vectors")
    asking = usable.where("asks").select(F.col("id").alias("query_id"), "same")
    queries = stored.where("nth = 1").join(asking.select("same").distinct(), "same", "left_semi")

    found = saved(_search(queries, stored, k + 1, tables, probes, seed), "neighbours")
    short = queries.join(found.where(F.col("place") == k + 1).select(F.col("query").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        every = _search(short, stored, k + 1, 1, None, seed)
        found = found.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(every)
    answers = found.join(queries.select(F.col("id").alias("query"), "same"), "query")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (
        asking.join(answers, "same")
        .where("id <> query_id")
        .withColumn("rank", place)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
