"""Days of a station's year are counted without groups or sorts of their own."""

from datetime import date, timedelta

from tests.test_plans import plan
from wxarchive.operators import rainfall


def days_of(spark, values):
    """Precipitation of one station (made up), by date."""
    rows = [("XXZ00000001", day, "PRCP", value, day.year) for day, value in values]
    return spark.createDataFrame(rows, "station_id string, obs_date date, element string, value double, year int")


def test_reported_days_are_counted_once_without_a_group_per_day(spark):
    year = [date(2000, 1, 1) + timedelta(n) for n in range(366)]
    daily = days_of(spark, [(day, 2.0) for day in [*year, *year[60:65]]] + [(date(2001, 1, 1), None)])
    result = rainfall.annual_precipitation_per_station(daily)
    assert plan(result).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, result.collect())) == [("XXZ00000001", 2000, 742.0, 366), ("XXZ00000001", 2001, None, 0)]


def test_runs_cross_the_whole_year_without_a_sort(spark):
    year = [date(2000, 1, 1) + timedelta(n) for n in range(366)]
    wet = {*year[50:130], year[365]}
    daily = days_of(spark, [(day, 20.0 if day in wet else 0.0) for day in year if day != year[200]])
    result = rainfall.consecutive_dry_wet_days(daily)
    assert "Window" not in plan(result)
    assert [tuple(row) for row in result.collect()] == [("XXZ00000001", 2000, 164, 80)]
