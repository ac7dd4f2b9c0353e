"""Export reconciliation: save each published result and prove the saved copy is whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators import rainfall
from wxarchive.plans.climate import nz_temperatures, rainfall_yearly
from wxarchive.plans.stations import enriched_stations
from wxarchive.plans.wind import us_wind
from wxarchive.session import new_output_folder
from wxarchive.sources import reconcile_count, union_parts, write_counted, write_csv


def export_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven published exports and compare each with the query behind it.

    Tables are written as Parquet, CSV copies headerless (failing if they exist) from
    the saved table. Each source's rows are counted while it is written, so no query
    runs twice; the written rows are counted from the files. One row per export:
    source rows, rows read back and whether they match.
    """
    root = out_dir or new_output_folder(spark, "exports")
    checks = []

    def table(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        path = f"{root}/{name}"
        rows = write_counted(df, lambda d: d.write.mode("errorifexists").parquet(path))
        saved = spark.read.parquet(path)
        checks.append(reconcile_count(rows, saved, name))
        return saved, rows

    def csv(saved: DataFrame, source_rows: int, name: str) -> None:
        path = f"{root}/{name}"
        write_csv(saved, path)
        checks.append(reconcile_count(source_rows, spark.read.schema(saved.schema).csv(path), name))

    table(enriched_stations(spark, tables_dir), "enriched_stations")
    csv(*table(nz_temperatures(spark, tables_dir), "nz_temperature_table"), "nz_temperature_csv")
    csv(*table(us_wind(spark, tables_dir), "us_wind_table"), "us_wind_csv")
    saved_yearly, _ = table(rainfall_yearly(spark, tables_dir), "rainfall_by_country_year")
    by_country = rainfall.rainfall_by_country(saved_yearly)
    by_country_path = f"{root}/rainfall_by_country_csv"
    rows = write_counted(by_country, lambda d: write_csv(d, by_country_path))
    checks.append(reconcile_count(rows, spark.read.schema(by_country.schema).csv(by_country_path), "rainfall_by_country_csv"))
    return union_parts(checks)
