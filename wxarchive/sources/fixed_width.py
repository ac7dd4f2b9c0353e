"""Parsers for the archive's fixed-width text lists (stations, inventory, countries, states).

Each parser takes a DataFrame with one text column ``line`` (one record per row, as
``spark.read.text`` produces after renaming ``value``) and cuts it into typed columns with
one projection, so a parse is a narrow, fully pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.functions import fixed_field
from wxarchive.schema import COUNTRY_LAYOUT, INVENTORY_LAYOUT, STATE_LAYOUT, STATION_LAYOUT


def parse_fixed_width(lines: DataFrame, layout, line_col: str = "line") -> DataFrame:
    """Cut each line into the columns of ``layout``, one output row per input line."""
    return lines.select(
        *[fixed_field(F.col(line_col), start, length, dtype).alias(name) for name, start, length, dtype in layout]
    )


def parse_stations(lines: DataFrame) -> DataFrame:
    """Station list: id, latitude, longitude, elevation, state, name, GSN, HCN/CRN and WMO id.

    Elevation -999.9 (unknown) is kept as written; fields a short line lacks are ``''``.
    """
    return parse_fixed_width(lines, STATION_LAYOUT)


def parse_inventory(lines: DataFrame) -> DataFrame:
    """Inventory: which element a station reports and in which span of years."""
    return parse_fixed_width(lines, INVENTORY_LAYOUT)


def parse_countries(lines: DataFrame) -> DataFrame:
    """Country list: code and name; a bracketed parent state stays part of the name."""
    return parse_fixed_width(lines, COUNTRY_LAYOUT)


def parse_states(lines: DataFrame) -> DataFrame:
    """State and province list: code and name."""
    return parse_fixed_width(lines, STATE_LAYOUT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder or glob of them) as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return parse_stations(read_lines(spark, path))


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    return parse_inventory(read_lines(spark, path))


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    return parse_countries(read_lines(spark, path))


def read_states(spark: SparkSession, path: str) -> DataFrame:
    return parse_states(read_lines(spark, path))
