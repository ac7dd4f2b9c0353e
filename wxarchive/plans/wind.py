"""Wind jobs and the season classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators import model, temperature, wind
from wxarchive.plans.climate import nz_temperatures
from wxarchive.operators.joins import lookup_join
from wxarchive.plans.stations import station_country_table
from wxarchive.session import new_output_folder
from wxarchive.sources import ArchiveTables, checked_write


def us_wind(spark: SparkSession, tables_dir: str, text: str = "United States") -> DataFrame:
    """Wind rows of the stations whose country name contains ``text`` (not saved)."""
    return wind.wind_observations(ArchiveTables(spark, tables_dir).daily(), station_country_table(spark, tables_dir), text)


def us_wind_extract(spark: SparkSession, tables_dir: str, text: str = "United States", out_dir: str | None = None) -> DataFrame:
    """Save the wind extract as a table and as headerless CSV, check both, return the table."""
    root = out_dir or new_output_folder(spark, "wind_extract")
    checked_write(us_wind(spark, tables_dir, text), f"{root}/table", f"{root}/csv")
    return spark.read.parquet(f"{root}/table")


def extract_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year per country in the temperature and the wind extract."""
    temp = temperature.year_coverage(nz_temperatures(spark, tables_dir)).withColumn("extract", F.lit("temperature"))
    wnd = temperature.year_coverage(us_wind(spark, tables_dir)).withColumn("extract", F.lit("wind"))
    return temp.unionByName(wnd).select("extract", "country_name", "first_year", "last_year")


def windiest_stations(spark: SparkSession, tables_dir: str, year: int = 2017, k: int = 6) -> DataFrame:
    return wind.windiest_stations(us_wind(spark, tables_dir), year, k)


def wind_vectors(spark: SparkSession, tables_dir: str, year: int = 2017, station_ids: list[str] | None = None) -> DataFrame:
    return wind.wind_vectors(us_wind(spark, tables_dir), year, station_ids)


def wind_rose(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2017,
    sectors: int = 12,
    speed_step: float = 10,
    station_ids: list[str] | None = None,
) -> DataFrame:
    """Days per direction and speed band of each station, or only of those in ``station_ids``."""
    return wind.wind_rose(wind_vectors(spark, tables_dir, year, station_ids), sectors, speed_step)


def season_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.season_features(us_wind(spark, tables_dir))


def season_sample_split(spark: SparkSession, tables_dir: str, n: int = 500, n_train: int = 300) -> DataFrame:
    return model.season_sample_split(season_features(spark, tables_dir), n, n_train)


def knn_season_predictions(spark: SparkSession, tables_dir: str, ks=(1, 3)) -> DataFrame:
    """Season predicted from wind speed for every test row of the sample, for each k."""
    split = season_sample_split(spark, tables_dir).where(F.col("value").isNotNull()).checkpoint(eager=True)
    return model.season_predictions(split, ks)


def knn_confusion_matrix(spark: SparkSession, tables_dir: str, ks=(1, 3)) -> DataFrame:
    return model.confusion_matrix(knn_season_predictions(spark, tables_dir, ks), ks)


def knn_accuracy(spark: SparkSession, tables_dir: str, ks=(1, 3)) -> DataFrame:
    return model.accuracy(knn_season_predictions(spark, tables_dir, ks))


def prediction_counts(spark: SparkSession, tables_dir: str, ks=(1, 3)) -> DataFrame:
    return model.prediction_counts(knn_season_predictions(spark, tables_dir, ks))


def wind_speed_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of wind speed per season over the sample's training rows."""
    split = season_sample_split(spark, tables_dir)
    return model.speed_summary_by_season(split.where(F.col("split") == "train"))


def knn_season_full(
    spark: SparkSession, tables_dir: str, k: int = 3, test_fraction: float = 0.4, out_dir: str | None = None
) -> DataFrame:
    """The season classifier trained and tested on the whole labelled wind table.

    Rows are split by their hash (40% test); every test row is predicted from all
    training rows. Predictions are saved with station, date, actual and predicted season.
    """
    features = season_features(spark, tables_dir).where(F.col("value").isNotNull())
    split = model.hash_split(features, test_fraction).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    pred = model.knn_classify(train, test, k).select(
        "station_id", "obs_date", "value", F.col("season").alias("actual"), "predicted", F.lit(int(k)).alias("k")
    )
    path = out_dir or new_output_folder(spark, "season_predictions")
    pred.write.mode("errorifexists").parquet(path)
    return model.accuracy(spark.read.parquet(path))


def knn_season_by_hemisphere(spark: SparkSession, tables_dir: str, k: int = 3, test_fraction: float = 0.4) -> DataFrame:
    """The whole-table season classifier under two labellings: northern seasons at every
    latitude, and each station's own hemisphere (seasons shifted by half a year south of
    the equator). Same hash split and k; one accuracy row per labelling."""
    latitude = station_country_table(spark, tables_dir).groupBy("station_id").agg(F.min("latitude").alias("latitude"))
    features = lookup_join(season_features(spark, tables_dir).where(F.col("value").isNotNull()), latitude, "station_id")
    split = model.hash_split(features, test_fraction).checkpoint(eager=True)
    out = None
    for name, label in (("northern", F.col("season")), ("by_hemisphere", model.hemisphere_season("season", "latitude"))):
        labelled = split.withColumn("season", label)
        train = labelled.where(F.col("split") == "train")
        test = labelled.where(F.col("split") == "test")
        pred = model.knn_classify(train, test, k).select(F.lit(int(k)).alias("k"), F.col("season").alias("actual"), "predicted")
        acc = model.accuracy(pred).select(F.lit(name).alias("labelling"), "k", "test_rows", "correct", "accuracy")
        out = acc if out is None else out.unionByName(acc)
    return out
