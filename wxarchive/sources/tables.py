"""The archive's stored input tables, one Parquet file or folder per table under one root.

``observations`` holds the delivered daily rows (the eight CSV fields and ``file_year``);
the station, inventory, country and state lists are kept as raw fixed-width lines; and
``country_iso`` maps FIPS country codes to ISO alpha-3 codes.

A converted archive holds the same tables typed and validated, in folders of other names
(``CONVERTED_TABLES``). Jobs read either kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.schema import COUNTRY_ISO, COUNTRY_LINES, DAILY_COLUMNS, DENSE_OBSERVATIONS, INVENTORY_LINES, OBSERVATIONS, STATE_LINES, STATION_LINES
from wxarchive.sources.daily import read_daily_archive, validate_daily
from wxarchive.sources.fixed_width import parse_countries, parse_inventory, parse_states, parse_stations

#: The tables of a converted archive, each a folder of Parquet files.
CONVERTED_TABLES = ("observations", "stations", "inventory", "countries", "states")


def is_converted(spark: SparkSession, tables_dir: str) -> bool:
    """Whether ``tables_dir`` holds a converted archive."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/stations")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class ArchiveTables:
    """Lazy accessors for the stored tables and their parsed forms under ``tables_dir``.

    ``daily_archive`` names a daily archive that ``write_daily_archive`` made of the same tables,
    partitioned by year. ``daily`` then reads it instead of validating the delivered rows again,
    and year predicates prune whole partitions.

    If ``tables_dir`` holds a converted archive, its typed tables are read as they are. Its
    delivered rows then have null for dates that weren't valid.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, daily_archive: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.daily_archive = daily_archive
        self.converted = is_converted(spark, tables_dir)

    def typed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir.rstrip('/')}/{name}")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def observations(self) -> DataFrame:
        if self.converted:
            return self.typed("observations").withColumn("obs_date", F.date_format("obs_date", "yyyyMMdd")).drop("year")
        return self.raw(OBSERVATIONS)

    def daily(self) -> DataFrame:
        if self.daily_archive:
            return read_daily_archive(self.spark, self.daily_archive)
        if self.converted:
            return self.typed("observations").select(*DAILY_COLUMNS)
        return validate_daily(self.observations())

    def dense_daily(self) -> DataFrame:
        """The near-complete series of selected stations, validated like ``daily``."""
        return validate_daily(self.raw(DENSE_OBSERVATIONS))

    def stations(self) -> DataFrame:
        return self.typed("stations") if self.converted else parse_stations(self.raw(STATION_LINES))

    def inventory(self) -> DataFrame:
        return self.typed("inventory") if self.converted else parse_inventory(self.raw(INVENTORY_LINES))

    def countries(self) -> DataFrame:
        return self.typed("countries") if self.converted else parse_countries(self.raw(COUNTRY_LINES))

    def states(self) -> DataFrame:
        return self.typed("states") if self.converted else parse_states(self.raw(STATE_LINES))

    def country_iso(self) -> DataFrame:
        return self.raw(COUNTRY_ISO)
