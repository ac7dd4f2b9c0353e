"""Column names, fixed-width layouts and domain constants of the daily weather archive."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The five core elements of the daily archive: precipitation, snowfall, snow depth,
# maximum and minimum temperature.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# Quality flags that mark an observation as having failed a check. 'Z' (flagged as a
# result of an official reconciliation) is not a failure, and neither is a null flag.
FAILED_QUALITY_FLAGS = ("D", "G", "I", "K", "L", "M", "N", "O", "R", "S", "T", "W", "X")

# Season of each calendar month, January first: 1 spring (Mar-May), 2 summer (Jun-Aug),
# 3 autumn (Sep-Nov), 4 winter (Dec-Feb). Northern seasons are used at every latitude.
SEASON_BY_MONTH = (4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4)
SEASONS = (1, 2, 3, 4)

# Wind elements: daily mean speed (tenths of m/s) and daily mean direction (degrees).
WIND_SPEED = "AWND"
WIND_DIRECTION = "AWDR"

EARTH_RADIUS_KM = 6371.0

# Fixed-width layouts as (column, first character (1-based), length, type).
STATION_LAYOUT = (
    ("station_id", 1, 11, "string"),
    ("latitude", 13, 8, "double"),
    ("longitude", 22, 9, "double"),
    ("elevation", 32, 6, "double"),
    ("state_code", 39, 2, "string"),
    ("station_name", 42, 30, "string"),
    ("gsn_flag", 73, 3, "string"),
    ("hcn_crn_flag", 77, 3, "string"),
    ("wmo_id", 81, 5, "string"),
)
INVENTORY_LAYOUT = (
    ("station_id", 1, 11, "string"),
    ("latitude", 13, 8, "double"),
    ("longitude", 22, 9, "double"),
    ("element", 32, 4, "string"),
    ("first_year", 37, 4, "int"),
    ("last_year", 42, 4, "int"),
)
COUNTRY_LAYOUT = (("country_code", 1, 2, "string"), ("country_name", 4, 47, "string"))
STATE_LAYOUT = (("state_code", 1, 2, "string"), ("state_name", 4, 47, "string"))

# The yearly daily files are headerless CSV with these eight fields, read without inference.
DAILY_CSV_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("obs_date", StringType()),
        StructField("element", StringType()),
        StructField("value", DoubleType()),
        StructField("measurement_flag", StringType()),
        StructField("quality_flag", StringType()),
        StructField("source_flag", StringType()),
        StructField("obs_time", StringType()),
    ]
)

# The delivered observations table: the CSV fields plus the year of the file they came in.
RAW_OBSERVATION_SCHEMA = StructType(DAILY_CSV_SCHEMA.fields + [StructField("file_year", IntegerType())])

# Columns of the validated daily table.
DAILY_COLUMNS = (
    "station_id",
    "obs_date",
    "element",
    "value",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "obs_time",
    "year",
)

# Columns of the enriched station table, in order.
ENRICHED_STATION_COLUMNS = (
    "station_id",
    "state_code",
    "country_code",
    "latitude",
    "longitude",
    "elevation",
    "station_name",
    "gsn_flag",
    "hcn_crn_flag",
    "wmo_id",
    "country_name",
    "state_name",
    "core_count",
    "distinct_count",
    "other_count",
    "first_year",
    "last_year",
)

# Names of the stored input tables.
OBSERVATIONS = "observations"
DENSE_OBSERVATIONS = "dense_observations"
STATION_LINES = "station_lines"
INVENTORY_LINES = "inventory_lines"
COUNTRY_LINES = "country_lines"
STATE_LINES = "state_lines"
COUNTRY_ISO = "country_iso"
INPUT_TABLES = (OBSERVATIONS, STATION_LINES, INVENTORY_LINES, COUNTRY_LINES, STATE_LINES, COUNTRY_ISO)
