"""Places and running totals over an order of all rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: list[str], total: str | None = None) -> DataFrame:
    """``df`` with ``position`` (from 0, in ascending ``order``) and ``before``.

    ``before`` is the sum of column ``total`` over the rows at smaller positions (0 without
    ``total``). Rows are dealt into ranges of the order; each range counts its own rows and is
    shifted by the totals of the ranges before it, one row per range. ``order`` should end in
    a hash or an id, so that no range gathers more than its share. The dealt rows are
    checkpointed, because Spark draws the range bounds anew each time it deals them.
    """
    amount = F.col(total) if total else F.lit(0)
    dealt = (
        df.withColumn("_amount", amount.cast("long"))
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_s"))
        .select(
            "_range",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"),
            F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_sum"),
        )
    )
    within = Window.partitionBy("_range").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within))
        .withColumn("_upto", F.sum("_amount").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(starts), "_range")
        .withColumn("position", F.col("_first") + F.col("_row") - 1)
        .withColumn("before", F.col("_sum") + F.col("_upto") - F.col("_amount"))
        .drop("_range", "_amount", "_row", "_upto", "_first", "_sum")
    )
