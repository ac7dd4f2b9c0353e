"""Training shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.ranking import running_totals


def interleave_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Proportional stratified interleaving: one row per document with ``shard`` and ``slot``.

    Documents are shuffled within their source by a seeded hash and ranked. A document of rank
    r among n gets the fractional rank (r + u) / n, where u is a hash of the source between 0
    and 1, so a source of few documents doesn't always fall in the same shard. All documents
    are then ordered by fractional rank and cut into ``n_shards`` runs. Row counts of shards
    differ by at most one, and a source's rows per shard by about one.

    ``slot`` counts from 0 without gaps in each shard. A null source is a source of its own.
    Repeated rows each get a place. An empty table gives no rows.

    Returns ``id_col``, ``source_col``, ``shard`` and ``slot``.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
    )
    ranked = running_totals(rows, ["source", "key", "id"])
    sources = ranked.groupBy(F.col("source").alias("of")).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    n_rows = ranked.count()
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "key", ((F.col("position") - F.col("first") + offset) / F.col("n")).alias("fraction")
    )
    placed = running_totals(spread, ["fraction", "key", "id"])
    shard = F.expr(f"position * {n_shards} div {max(n_rows, 1)}")
    first = F.expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "shard", (F.col("position") - first).alias("slot")
    )
