"""Temperature and rainfall jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators import rainfall, temperature
from wxarchive.plans.stations import enriched_stations, station_country_table
from wxarchive.session import new_output_folder
from wxarchive.sources import ArchiveTables, checked_write, write_csv


def nz_temperatures(spark: SparkSession, tables_dir: str, code: str = "NZ") -> DataFrame:
    """One country's daily TMAX and TMIN rows with station attributes (not saved)."""
    return temperature.country_temperatures(ArchiveTables(spark, tables_dir).daily(), enriched_stations(spark, tables_dir), code)


def nz_temperature_extract(spark: SparkSession, tables_dir: str, code: str = "NZ", out_dir: str | None = None) -> DataFrame:
    """Save the country temperature extract as a Parquet table and as headerless CSV
    (failing if the target exists), check both row counts, return the saved table."""
    root = out_dir or new_output_folder(spark, "temperature_extract")
    checked_write(nz_temperatures(spark, tables_dir, code), f"{root}/table", f"{root}/csv")
    return spark.read.parquet(f"{root}/table")


def yearly_temperature_nz(spark: SparkSession, tables_dir: str, code: str = "NZ") -> DataFrame:
    return temperature.yearly_temperature(nz_temperatures(spark, tables_dir, code))


def station_yearly_temperature(
    spark: SparkSession, tables_dir: str, code: str = "NZ", station_ids: list[str] | None = None
) -> DataFrame:
    return temperature.station_yearly_temperature(nz_temperatures(spark, tables_dir, code), station_ids)


def rainfall_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-year mean rainfall, computed (not saved)."""
    return rainfall.rainfall_by_country_year(ArchiveTables(spark, tables_dir).daily(), station_country_table(spark, tables_dir))


def rainfall_by_country_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the country-year rainfall table and return it, wettest first."""
    path = out_dir or new_output_folder(spark, "rainfall_by_country_year")
    rainfall_yearly(spark, tables_dir).write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    return saved.orderBy(
        F.col("avg_rainfall").desc_nulls_last(), F.col("year").asc_nulls_last(), F.col("country_code").asc_nulls_last()
    )


def rainfall_by_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Country rainfall as the mean of yearly means; saved as headerless CSV (failing if
    the target exists). The observations are read once, for both the file and the result."""
    result = rainfall.rainfall_by_country(rainfall_yearly(spark, tables_dir)).checkpoint()
    path = out_dir or new_output_folder(spark, "rainfall_by_country_csv")
    write_csv(result, path)
    return result


def rainfall_map_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country rainfall with ISO alpha-3 codes, the table behind a world map."""
    by_country = rainfall.rainfall_by_country(rainfall_yearly(spark, tables_dir))
    return rainfall.with_iso3(by_country, ArchiveTables(spark, tables_dir).country_iso()).select(
        "country_code", "country_name", "avg_rainfall", "iso3"
    )


def annual_precipitation_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rainfall.annual_precipitation_per_station(ArchiveTables(spark, tables_dir).daily())


def rolling_7day_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rainfall.rolling_precipitation(ArchiveTables(spark, tables_dir).daily(), 7)


def monthly_station_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.monthly_station_climatology(ArchiveTables(spark, tables_dir).daily())


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.daily_temperature_range(ArchiveTables(spark, tables_dir).daily())


def country_year_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.country_year_extremes(ArchiveTables(spark, tables_dir).daily())


def station_completeness_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.station_completeness_by_year(ArchiveTables(spark, tables_dir).daily())


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.monthly_anomalies(ArchiveTables(spark, tables_dir).daily())


def snow_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.snow_season_summary(ArchiveTables(spark, tables_dir).daily())


def station_temperature_trend(
    spark: SparkSession, tables_dir: str, element: str = "TMAX", min_days: int = 1, min_years: int = 10
) -> DataFrame:
    return temperature.station_temperature_trend(ArchiveTables(spark, tables_dir).daily(), element, min_days, min_years)


def station_heat_waves(spark: SparkSession, tables_dir: str, quantile: float = 0.9, min_days: int = 3) -> DataFrame:
    return temperature.station_heat_waves(ArchiveTables(spark, tables_dir).daily(), quantile, min_days)


def precipitation_return_levels(spark: SparkSession, tables_dir: str, min_years: int = 10) -> DataFrame:
    return rainfall.precipitation_return_levels(ArchiveTables(spark, tables_dir).daily(), min_years=min_years)


def frost_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.frost_dates(ArchiveTables(spark, tables_dir).daily())


def degree_days(spark: SparkSession, tables_dir: str, base_c: float = 18.0) -> DataFrame:
    return temperature.degree_days(ArchiveTables(spark, tables_dir).daily(), base_c)


def station_climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature.station_climate_indices(ArchiveTables(spark, tables_dir).daily())


def consecutive_dry_wet_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rainfall.consecutive_dry_wet_days(ArchiveTables(spark, tables_dir).daily())


def gridded_yearly_means(spark: SparkSession, tables_dir: str, element: str = "TMAX", cell_degrees: float = 5.0) -> DataFrame:
    t = ArchiveTables(spark, tables_dir)
    return temperature.gridded_yearly_means(t.daily(), t.stations(), element, cell_degrees)
