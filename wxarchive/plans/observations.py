"""Observation jobs: element counts, unpaired days, failed checks, unknown stations and
station attributes on every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import archive, quality
from wxarchive.plans.stations import enriched_stations, station_country_table
from wxarchive.schema import DAILY_COLUMNS
from wxarchive.sources import ArchiveTables


def core_element_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.core_element_frequency(ArchiveTables(spark, tables_dir).daily())


def elements_per_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.elements_per_station_day(ArchiveTables(spark, tables_dir).daily())


def tmin_without_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unpaired_observations(ArchiveTables(spark, tables_dir).daily(), "TMIN", "TMAX")


def unpaired_tmin_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unpaired_stations(ArchiveTables(spark, tables_dir).daily(), "TMIN", "TMAX")


def unpaired_network_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    unpaired = unpaired_tmin_stations(spark, tables_dir)
    return quality.unpaired_network_stations(unpaired, enriched_stations(spark, tables_dir))


def failed_quality_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.failed_quality_checks(ArchiveTables(spark, tables_dir).daily())


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ArchiveTables(spark, tables_dir)
    return quality.orphan_observations(t.daily(), t.stations())


def observations_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.observations_per_station(ArchiveTables(spark, tables_dir).daily())


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row with its station's country, state and position (null when the
    station is unknown)."""
    daily = ArchiveTables(spark, tables_dir).daily()
    return quality.enrich_observations(daily, station_country_table(spark, tables_dir)).select(
        *DAILY_COLUMNS, "country_code", "country_name", "state_code", "latitude", "longitude", "elevation"
    )


def station_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.station_gap_runs(ArchiveTables(spark, tables_dir).daily())
