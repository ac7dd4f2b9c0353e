"""Country-year rainfall kept up to date while daily files stream in.

Precipitation rows of each micro-batch get their country from the static station table
and update a running sum and count per (year, country) held in the query's state store,
which is checkpointed, so the state survives restarts. Late rows simply update their own
year's group. No watermark is needed: the state holds one sum and count per (year, country),
a number of groups bounded by the calendar and the country list, not by the data volume. Each batch emits only the groups it changed; they are merged into a small
snapshot table, one snapshot folder per batch id, so replaying a batch after a failure
rewrites the same snapshot. A pointer to the newest snapshot is written only after the
snapshot is complete, so readers always see a complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxarchive.operators.joins import bounded_broadcast
from wxarchive.operators.rainfall import station_countries
from wxarchive.sources.daily import validate_daily
from wxarchive.streaming.ingest import daily_file_stream

KEYS = ("year", "country_name", "country_code")


def rainfall_state_stream(daily_stream: DataFrame, st: DataFrame) -> DataFrame:
    """Running precipitation sum and count per (year, country name, country code)."""
    prcp = daily_stream.where(F.col("element") == "PRCP").select("station_id", "year", "value")
    joined = prcp.join(bounded_broadcast(station_countries(st)), "station_id", "left")
    return joined.groupBy(*KEYS).agg(F.sum("value").alias("total"), F.count("value").alias("n_values"))


def _snapshot_path(result_dir: str, batch_id: int) -> str:
    return f"{result_dir.rstrip('/')}/epoch={batch_id:012d}"


def _pointer_path(result_dir: str) -> str:
    return f"{result_dir.rstrip('/')}/_latest"


def _read_pointer(spark: SparkSession, result_dir: str) -> int | None:
    """Batch id of the newest complete snapshot, from the pointer written after it."""
    try:
        row = spark.read.text(_pointer_path(result_dir)).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return None
        raise
    return int(row[0]) if row is not None else None


def _write_pointer(spark: SparkSession, result_dir: str, batch_id: int) -> None:
    spark.range(1).select(F.lit(str(int(batch_id))).alias("value")).write.mode("overwrite").text(_pointer_path(result_dir))


def latest_snapshot(spark: SparkSession, result_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (optionally older than batch ``before``), or None.

    The pointer names it directly, so a long-running stream does not list all of its
    snapshot folders each batch; only a first batch or a replayed one falls back to the
    listing.
    """
    pointer = _read_pointer(spark, result_dir)
    if pointer is not None and (before is None or pointer < before):
        return spark.read.parquet(_snapshot_path(result_dir, pointer))
    try:
        snaps = spark.read.parquet(result_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err).lower():
            return None
        raise
    if before is not None:
        snaps = snaps.where(F.col("epoch") < int(before))
    latest = snaps.agg(F.max("epoch")).first()[0]
    if latest is None:
        return None
    return snaps.where(F.col("epoch") == latest).drop("epoch")


def _merge_batch(result_dir: str):
    def merge(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        previous = latest_snapshot(spark, result_dir, before=batch_id)
        changed = updated.select(*KEYS, "total", "n_values")
        if previous is None:
            merged = changed
        else:
            same_key = [previous[k].eqNullSafe(changed[k]) for k in KEYS]
            cond = same_key[0]
            for c in same_key[1:]:
                cond = cond & c
            merged = previous.join(changed, cond, "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(_snapshot_path(result_dir, batch_id))
        _write_pointer(spark, result_dir, batch_id)

    return merge


def start_rainfall_stream(
    spark: SparkSession,
    landing_dir: str,
    st: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    daily = validate_daily(daily_file_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        rainfall_state_stream(daily, st)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_merge_batch(result_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rainfall_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current country-year mean rainfall from the newest snapshot, wettest first."""
    snap = latest_snapshot(spark, result_dir)
    if snap is None:
        raise RuntimeError(f"no rainfall snapshot in {result_dir} yet")
    avg = F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values").cast("double"))
    return snap.select(F.col("year").cast("int"), "country_name", "country_code", avg.alias("avg_rainfall")).orderBy(
        F.col("avg_rainfall").desc_nulls_last(), F.col("year").asc_nulls_last(), F.col("country_code").asc_nulls_last()
    )
