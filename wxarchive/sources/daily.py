"""Reading and validating the daily observations.

The archive arrives as one headerless CSV file per year (``<year>.csv.gz``). Validation
turns the ``yyyyMMdd`` text into a date (null when it is no real date), derives the year
and keeps every row: a bad date, a null value or an unknown station never drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxarchive.functions import observation_year, parse_obs_date
from wxarchive.schema import DAILY_COLUMNS, DAILY_CSV_SCHEMA
from wxarchive.sources.files import write_counted


def validate_daily(raw: DataFrame, keep_file_year: bool = False) -> DataFrame:
    """Typed daily rows: ``obs_date`` as a date, ``year`` derived from it, times kept as text.

    One output row per input row. ``obs_time`` stays ``HHmm`` text, so ``0700`` and
    ``2400`` survive unchanged.
    """
    obs_date = parse_obs_date("obs_date")
    cols = [
        F.col("station_id"),
        obs_date.alias("obs_date"),
        F.col("element"),
        F.col("value").cast("double").alias("value"),
        F.col("measurement_flag"),
        F.col("quality_flag"),
        F.col("source_flag"),
        F.col("obs_time").cast("string").alias("obs_time"),
        observation_year(obs_date).alias("year"),
    ]
    if keep_file_year:
        cols.append(F.col("file_year"))
    return raw.select(*cols)


def read_daily_csv(spark: SparkSession, paths) -> DataFrame:
    """Headerless yearly CSV files read with the fixed schema, no inference.

    Quotes inside a quoted field are doubled, and empty text is read as null. ``file_year`` is
    taken from each file's name. A gzip file cannot be split, so each
    yearly file is one read task; convert the archive to Parquet once (see
    ``write_daily_archive``) and run the analyses on that.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.schema(DAILY_CSV_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").option("escape", '"').csv(list(paths))
    file_year = F.regexp_extract(F.col("_metadata.file_name"), r"(\d{4})\.csv", 1).try_cast("int")
    fields = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in DAILY_CSV_SCHEMA]
    return df.select(*fields, file_year.alias("file_year"))


def read_daily_years(spark: SparkSession, root: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Only the yearly files of ``first_year``..``last_year`` (or every file), chosen by path
    before anything is read. The years form one brace glob, so a year without a file in
    the range is simply absent rather than an error."""
    if first_year is None and last_year is None:
        return read_daily_csv(spark, f"{root.rstrip('/')}/*.csv.gz")
    years = ",".join(str(y) for y in range(int(first_year), int(last_year) + 1))
    return read_daily_csv(spark, f"{root.rstrip('/')}/{{{years}}}.csv.gz")


def select_file_years(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Rows delivered in the files of ``first_year``..``last_year``.

    On a table stored with ``file_year`` as a partition column, or sorted by it as the
    delivered archive is, the predicate reaches the scan and skips the other files'
    data before it is read.
    """
    return raw.where(F.col("file_year").between(int(first_year), int(last_year)))


def load_daily_years(raw: DataFrame, first_year: int = 1996, last_year: int = 1998) -> DataFrame:
    """Validated rows of the files ``first_year``..``last_year``, with ``file_year`` kept."""
    return validate_daily(select_file_years(raw, first_year, last_year), keep_file_year=True)


def write_daily_archive(daily: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> int:
    """Write the validated archive as Parquet partitioned by ``year``; return rows written.

    A rebalance on ``year`` brings each year's rows together, splitting large years, so the
    number of files follows the size of the data and not the number of scan tasks. The rows are counted while they are written and again from the written files.
    """
    source_rows = write_counted(
        daily.select(*DAILY_COLUMNS),
        lambda d: d.hint("rebalance", "year").write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).partitionBy("year").parquet(path),
    )
    written_rows = daily.sparkSession.read.parquet(path).count()
    if written_rows != source_rows:
        raise RuntimeError(f"archive write at {path}: {written_rows} rows written, {source_rows} read")
    return written_rows


def read_daily_archive(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned archive, columns in their usual order.

    Spark infers the type of a partition column from its values; an archive in which no date
    is valid has none, so ``year`` is cast.
    """
    return spark.read.parquet(path).withColumn("year", F.col("year").cast("int")).select(*DAILY_COLUMNS)
