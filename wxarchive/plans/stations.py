"""Station jobs: the enriched station table, inventory summaries and the census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import census, quality, stations
from wxarchive.session import new_output_folder
from wxarchive.sources import ArchiveTables


def enriched_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17-column station table, computed (not saved)."""
    t = ArchiveTables(spark, tables_dir)
    return stations.enrich_stations(t.stations(), t.countries(), t.states(), t.inventory())


def station_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed stations with country code and name: all that country lookups need, without
    the state and inventory joins of the full table."""
    t = ArchiveTables(spark, tables_dir)
    return stations.with_country(t.stations(), t.countries())


def build_enriched_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the enriched station table, save it as Parquet and return the saved rows."""
    path = out_dir or new_output_folder(spark, "enriched_stations")
    enriched_stations(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.inventory_summary(ArchiveTables(spark, tables_dir).inventory())


def station_census_report(spark: SparkSession, tables_dir: str, year: int = 2017, out_dir: str | None = None) -> DataFrame:
    """Census metrics over the station table; saves the per-country and per-state counts."""
    root = out_dir or new_output_folder(spark, "station_census")
    st = enriched_stations(spark, tables_dir)
    census.stations_per_country(st).write.mode("errorifexists").parquet(f"{root}/stations_per_country")
    census.stations_per_state(st).write.mode("errorifexists").parquet(f"{root}/stations_per_state")
    return census.census_report(st, year)


def stations_per_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or new_output_folder(spark, "stations_per_country")
    census.stations_per_country(enriched_stations(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stations_per_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or new_output_folder(spark, "stations_per_state")
    census.stations_per_state(enriched_stations(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stations_missing_wmo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.stations_missing_wmo(ArchiveTables(spark, tables_dir).stations())


def stations_active_in_year(spark: SparkSession, tables_dir: str, year: int = 2017) -> DataFrame:
    return census.stations_active_in(enriched_stations(spark, tables_dir), year)


def stations_in_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.stations_in_network(ArchiveTables(spark, tables_dir).stations())


def stations_in_multiple_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.stations_in_multiple_networks(ArchiveTables(spark, tables_dir).stations())


def southern_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.southern_stations(ArchiveTables(spark, tables_dir).stations())


def stations_by_country_name(
    spark: SparkSession, tables_dir: str, text: str = "United States", territories_only: bool = False
) -> DataFrame:
    return census.stations_by_country_name(enriched_stations(spark, tables_dir), text, territories_only)


def stations_by_country_code(spark: SparkSession, tables_dir: str, code: str = "NZ") -> DataFrame:
    return census.stations_by_country_code(ArchiveTables(spark, tables_dir).stations(), code)


def stations_with_all_core_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.stations_with_all_core_elements(ArchiveTables(spark, tables_dir).inventory())


def precipitation_only_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.precipitation_only_stations(ArchiveTables(spark, tables_dir).inventory())


def inventory_vs_observed_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ArchiveTables(spark, tables_dir)
    return quality.inventory_vs_observed_years(t.inventory(), t.daily())
