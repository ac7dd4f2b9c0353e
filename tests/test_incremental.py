"""Streaming ingestion, the streaming rainfall table and the archive merge, on made-up rows."""

import os
import time

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wxarchive.operators import rainfall
from wxarchive.schema import RAW_OBSERVATION_SCHEMA
from wxarchive.sources import read_daily_archive, validate_daily, write_daily_archive
from wxarchive.streaming.ingest import ingest_available, read_ingested_archive, start_ingest
from wxarchive.streaming.rainfall import rainfall_result, start_rainfall_stream

# Made-up deliveries: repeats, an invalid date, a null value, a late row, an unknown station.
ROWS = [
    ("US000000001", "20000101", "PRCP", 10.0, None, None, "S", "0700", 2000),
    ("US000000001", "20000101", "PRCP", 10.0, None, None, "S", "0700", 2000),
    ("US000000001", "20000102", "PRCP", None, None, None, "S", None, 2000),
    ("NZ000000001", "20000230", "PRCP", 3.0, None, None, "S", None, 2000),
    ("NZ000000001", "20010105", "PRCP", 7.0, None, "D", "S", "2400", 2001),
    ("NZ000000001", "20000105", "PRCP", 9.0, None, None, "S", None, 2001),
    ("US000000001", "20000101", "PRCP", 12.0, None, None, "S", None, 2002),
    ("QQ000000009", "20020301", "PRCP", 4.0, None, None, "S", None, 2002),
    ("US000000001", "20020301", "TMAX", 250.0, None, None, "S", None, 2002),
    ("US000000001", "20030301", "PRCP", 1.0, "T", None, "S", None, 2003),
]


def raw(spark, rows=ROWS):
    return spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA)


def stations(spark):
    return spark.createDataFrame(
        [("US000000001", "US", "United States"), ("NZ000000001", "NZ", "New Zealand")],
        "station_id string, country_code string, country_name string",
    )


def deliver(df, landing):
    df.write.mode("append").partitionBy("file_year").parquet(landing)


def test_ingest_in_waves_with_restarts_equals_batch_load(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ckpt"
    df = raw(spark)
    deliver(df.where("file_year <= 2001"), landing)
    ingest_available(spark, landing, out, ckpt, max_files_per_trigger=1)
    deliver(df.where("file_year > 2001"), landing)
    ingest_available(spark, landing, out, ckpt, max_files_per_trigger=1)
    ingest_available(spark, landing, out, ckpt)  # nothing new: no rows added twice
    assert rows_of(read_ingested_archive(spark, out)) == rows_of(validate_daily(df))


def test_ingest_stopped_while_running_then_restarted(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ckpt"
    df = raw(spark)
    deliver(df, landing)
    q = start_ingest(spark, landing, out, ckpt, max_files_per_trigger=1, available_now=False, processing_time="0 seconds")
    deadline = time.time() + 120
    while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    ingest_available(spark, landing, out, ckpt, max_files_per_trigger=2)
    assert rows_of(read_ingested_archive(spark, out)) == rows_of(validate_daily(df))


def test_streamed_rainfall_equals_batch(spark, scratch):
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    df = raw(spark)
    st = stations(spark)
    for years in ("file_year = 2003", "file_year = 2001", "file_year in (2000, 2002)"):
        deliver(df.where(years), landing)
        q = start_rainfall_stream(spark, landing, st, result, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    batch = rainfall.rainfall_by_country_year(validate_daily(df), st)
    assert rows_of(rainfall_result(spark, result)) == rows_of(batch)


def test_archive_of_only_invalid_dates_keeps_its_types(spark, scratch):
    bad = raw(spark).limit(3).withColumn("obs_date", F.lit("20001399"))
    write_daily_archive(validate_daily(bad), f"{scratch}/bad")
    back = read_daily_archive(spark, f"{scratch}/bad")
    assert dict(back.dtypes)["year"] == "int" and back.where("year is null").count() == 3


def test_ingest_of_delivered_csv_files(spark, scratch):
    # Made-up yearly CSV deliveries in file_year folders, as they arrive.
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ckpt"
    files = {
        2000: ["AA000000001,20000101,PRCP,5,,,S,0700", "AA000000001,20000230,TMAX,1,,,S,"],
        2001: ["AA000000001,20010101,PRCP,,T,,S,2400", "AA000000001,20010101,PRCP,,T,,S,2400"],
    }
    for i, (year, lines) in enumerate(files.items()):
        os.makedirs(f"{landing}/file_year={year}")
        with open(f"{landing}/file_year={year}/{year}.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        ingest_available(spark, landing, out, ckpt, fmt="csv")
    got = read_ingested_archive(spark, out).collect()
    assert len(got) == 4
    assert sum(1 for r in got if r.obs_date is None) == 1
    assert sorted(r.obs_time for r in got if r.obs_time) == ["0700", "2400", "2400"]
