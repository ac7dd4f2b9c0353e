"""The whole study of an archive in one run: every published table, made and saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.plans import climate, conversion, distances, stations, wind
from wxarchive.sources import union_parts

#: The saved outputs: the job, the table under its folder, and the column whose sum is reported.
OUTPUTS = {
    "build_enriched_stations": (stations.build_enriched_stations, "", "elevation"),
    "stations_per_country": (stations.stations_per_country, "", "station_count"),
    "stations_per_state": (stations.stations_per_state, "", "station_count"),
    "nz_closest_station_pairs": (distances.nz_closest_station_pairs, "", "distance_km"),
    "nz_temperature_extract": (climate.nz_temperature_extract, "/table", "value"),
    "us_wind_extract": (wind.us_wind_extract, "/table", "value"),
    "rainfall_by_country_year": (climate.rainfall_by_country_year, "", "avg_rainfall"),
    "rainfall_by_country": (climate.rainfall_by_country, "", "avg_rainfall"),
}


def study_outputs(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Make all ``OUTPUTS`` from the tables in ``tables_dir`` and save each in a folder of ``out_dir``.

    Returns (``output``, ``row_count``, ``control_total``) from the files written: how many rows each
    has, and the sum of one of its columns, null if it has no value. A rerun that reports the same
    figures made the same study.
    """
    found = []
    for name, (job, table, column) in OUTPUTS.items():
        made = job(spark, tables_dir, out_dir=f"{out_dir}/{name}")
        path = f"{out_dir}/{name}{table}"
        if name == "rainfall_by_country":  # published as headerless CSV
            written = spark.read.schema(made.schema).csv(path)
        else:
            written = spark.read.schema(made.schema).parquet(path)
        total = F.sum(F.col(column).cast("double"))
        found.append(written.agg(F.count(F.lit(1)).alias("row_count"), total.alias("control_total")).select(F.lit(name).alias("output"), "*"))
    return union_parts(found)


def study_from_raw_archive(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Convert the raw files in ``raw_dir`` (see ``convert_raw_archive``) and make the study from the
    converted tables alone. They go to ``out_dir/tables``, the outputs to ``out_dir/outputs``."""
    conversion.convert_raw_archive(spark, raw_dir, f"{out_dir}/tables")
    return study_outputs(spark, f"{out_dir}/tables", f"{out_dir}/outputs")
