"""The enriched station table and the inventory summaries behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions import country_code
from wxarchive.operators.joins import lookup_join
from wxarchive.schema import CORE_ELEMENTS, ENRICHED_STATION_COLUMNS


def _lookup_by_code(table: DataFrame, code: str, name: str) -> DataFrame:
    """One row per non-blank code (the lists are keyed by code), ready to join."""
    return table.where(F.col(code) != "").groupBy(code).agg(F.min(name).alias(name))


def with_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``country_code`` (first two id characters) and ``country_name``; null if unknown."""
    st = stations.withColumn("country_code", country_code("station_id"))
    return lookup_join(st, _lookup_by_code(countries, "country_code", "country_name"), "country_code")


def with_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Adds ``state_name`` by the state code alone; null for blank or unknown codes."""
    return lookup_join(stations, _lookup_by_code(states, "state_code", "state_name"), "state_code")


def inventory_summary(inventory: DataFrame, core=CORE_ELEMENTS) -> DataFrame:
    """Per station: distinct elements, distinct core elements, the rest, and the year span.

    Two grouped aggregates instead of distinct counts: the first collapses repeated
    (station, element) lines map-side, the second counts elements per station. Both
    are hash aggregates with partial aggregation before each shuffle.
    """
    per_element = inventory.groupBy("station_id", "element").agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )
    return per_element.groupBy("station_id").agg(
        F.count_if(F.col("element").isin(*core)).cast("bigint").alias("core_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_count"),
        (F.count(F.lit(1)) - F.count_if(F.col("element").isin(*core))).cast("bigint").alias("other_count"),
        F.min("first_year").cast("int").alias("first_year"),
        F.max("last_year").cast("int").alias("last_year"),
    )


def enrich_stations(stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame) -> DataFrame:
    """The 17-column station table: one row per station line, with country and state
    names and the inventory summary. A station without inventory keeps null counts and
    years, not zeros. The summary is joined by Spark's choice of strategy: it grows with
    the station list, so it is not forced into a broadcast."""
    st = with_state(with_country(stations, countries), states)
    return st.join(inventory_summary(inventory), "station_id", "left").select(*ENRICHED_STATION_COLUMNS)


def stations_with_all_core_elements(inventory: DataFrame, core=CORE_ELEMENTS) -> DataFrame:
    """Stations whose inventory lists every core element (others may also be listed)."""
    return (
        inventory.where(F.col("element").isin(*core))
        .groupBy("station_id")
        .agg(F.count_distinct("element").alias("n"))
        .where(F.col("n") == len(core))
        .select("station_id")
    )


def precipitation_only_stations(inventory: DataFrame) -> DataFrame:
    """Stations all of whose inventory lines are for precipitation."""
    return (
        inventory.groupBy("station_id")
        .agg(F.bool_and(F.col("element") == "PRCP").alias("only_prcp"))
        .where(F.col("only_prcp"))
        .select("station_id")
    )
