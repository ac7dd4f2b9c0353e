"""Physical plans have the shape the jobs are designed for."""

import pytest
from pyspark.sql import functions as F

from wxarchive.operators import quality
from wxarchive.plans import climate, observations, stations, wind
from wxarchive.sources import ArchiveTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [
        observations.enrich_observations,
        observations.tmin_without_tmax,
        observations.orphan_observations,
        climate.rainfall_yearly,
        climate.rolling_7day_precipitation,
        climate.country_year_extremes,
        wind.us_wind,
        wind.wind_rose,
        stations.enriched_stations,
        observations.station_gap_runs,
        climate.monthly_anomalies,
        climate.station_heat_waves,
        climate.precipitation_return_levels,
        climate.frost_dates,
        climate.degree_days,
        climate.station_temperature_trend,
    ],
)
def test_no_python_evaluation(spark, tables_dir, job):
    text = plan(job(spark, tables_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_station_lookup_is_broadcast_and_facts_not_shuffled_for_it(spark, tables_dir):
    text = plan(climate.rainfall_yearly(spark, tables_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_element_filter_and_pruning_reach_the_scan(spark, tables_dir):
    df = climate.rainfall_yearly(spark, tables_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(element), EqualTo(element,PRCP)" in text
    obs_scan = [line for line in text.splitlines() if "observations.parquet" in line]
    assert obs_scan and all("measurement_flag" not in line for line in obs_scan)


def test_parsed_tables_are_projections_of_one_scan(spark, tables_dir):
    text = plan(ArchiveTables(spark, tables_dir).stations())
    assert "Exchange" not in text


def test_lookup_falls_back_to_a_shuffle_join_beyond_the_bound(spark, tables_dir):
    from tests.helpers import rows_of
    from wxarchive.operators.joins import BROADCAST_MAX_ROWS_CONF

    broadcast_rows = rows_of(climate.rainfall_yearly(spark, tables_dir))
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = climate.rainfall_yearly(spark, tables_dir)
        text = plan(df)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        assert rows_of(df) == broadcast_rows
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_few_but_wide_rows_are_not_broadcast(spark):
    from wxarchive.operators.joins import BROADCAST_MAX_BYTES_CONF, bounded_broadcast

    def hinted(df):
        return "broadcast" in bounded_broadcast(df)._jdf.queryExecution().logical().toString()

    spark.conf.set(BROADCAST_MAX_BYTES_CONF, "1000")
    try:
        assert hinted(spark.range(10)) and hinted(spark.range(0))
        assert not hinted(spark.range(10).withColumn("name", F.repeat(F.lit("x"), F.lit(500))))
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_CONF)


def test_delivered_rows_are_moved_once_for_the_duplicate_report(spark):
    columns = "station_id string, obs_date string, element string, value double, quality_flag string, file_year int"
    rows = [("a", "20000101", "TMAX", 0.0, None, 2000), ("a", "20000101", "TMAX", -0.0, None, 2000)]
    rows += [("b", "20000101", "TMAX", v, None, 2000) for v in (None, None, 1.0)] + [("c", "x", "TMIN", float("nan"), "I", 2000)] * 2
    report = quality.duplicate_observation_report(spark.createDataFrame(rows, columns))
    assert plan(report).count("Exchange hashpartitioning") == 2  # the rows by key, then a few counts by file
    assert [tuple(r) for r in report.collect()] == [(2000, 7, 4, 3, 1)]
