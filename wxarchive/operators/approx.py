"""Approximate aggregates: distinct reporting stations and value quantiles.

Both use mergeable sketches, so partial sketches are built map-side and only sketches
cross the shuffle, however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions import country_code


def approx_reporting_stations(daily: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct stations per country code and year, with exact row counts.

    An HLL sketch with 2^12 buckets has a relative standard error of about 1.6%; below a
    few hundred distinct values it keeps the exact set of hashed ids, so small counts are
    exact.
    """
    rows = daily.where(F.col("year").isNotNull()).select(country_code("station_id").alias("country_code"), "year", "station_id")
    agg = rows.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.hll_sketch_agg("station_id", lg_config_k).alias("sketch")
    )
    return agg.select(
        "country_code",
        F.col("year").cast("int"),
        "exact_rows",
        F.hll_sketch_estimate("sketch").cast("double").alias("approx_stations"),
    )


def approx_value_quantiles(daily: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-null values per element; each result is a value of the
    element's rows whose rank is within ``n / accuracy`` of the exact rank."""
    rows = daily.where(F.col("value").isNotNull())
    agg = rows.groupBy("element").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", list(probabilities), accuracy).alias("q"),
    )
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select("element", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
