"""The approximate aggregates stay within their stated error."""

import math

from pyspark.sql import functions as F

from wxarchive.operators import approx
from wxarchive.sources import ArchiveTables


def test_distinct_station_estimate_error(spark):
    # Made-up groups with 7 to 20,000 distinct station ids, each id repeated three times.
    sizes = [7, 99, 150, 1000, 5000, 20000]
    rows = spark.range(3).crossJoin(spark.createDataFrame([(s,) for s in sizes], "size long")).select(
        F.col("size"), F.col("id").alias("copy")
    )
    rows = rows.select("size", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("i"))
    daily = rows.select(
        F.concat(F.lit("US"), F.format_string("%09d", F.col("i"))).alias("station_id"),
        F.col("size").cast("int").alias("year"),
    )
    out = {r.year: r for r in approx.approx_reporting_stations(daily).collect()}
    for size in sizes:
        r = out[size]
        assert r.exact_rows == 3 * size
        if size < 100:
            assert r.approx_stations == size
        assert abs(r.approx_stations - size) <= 0.05 * size


def test_quantiles_rank_within_one_percent(spark, data_root):
    daily = ArchiveTables(spark, f"{data_root}/sf0.01").daily()
    got = {r.element: r for r in approx.approx_value_quantiles(daily).collect()}
    values = {}
    for r in daily.where(F.col("value").isNotNull()).select("element", "value").collect():
        values.setdefault(r.element, []).append(r.value)
    for element, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[element].n_values == n
        for p, q in ((0.5, got[element].p50), (0.9, got[element].p90), (0.99, got[element].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (element, p, q)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n
