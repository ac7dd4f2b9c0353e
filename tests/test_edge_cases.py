"""Hand-computed answers for edge cases, on rows the tests build (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxarchive.functions import has_without, haversine_km, season
from wxarchive.operators import  model, quality, rainfall, stations, temperature, wind
from wxarchive.schema import RAW_OBSERVATION_SCHEMA
from wxarchive.sources import parse_stations, validate_daily

D = dt.date


def raw_rows(spark, rows):
    """Raw observation rows: (station, date text, element, value, qflag, time, file_year)."""
    full = [(s, d, e, v, None, q, "S", t, fy) for s, d, e, v, q, t, fy in rows]
    return spark.createDataFrame(full, RAW_OBSERVATION_SCHEMA)


def daily_rows(spark, rows):
    return validate_daily(raw_rows(spark, rows))


def station_line(sid, lat, lon, elev="100.0", state="  ", name="X", gsn="   ", hcn="   ", wmo="     "):
    line = f"{sid:<11} {lat:>8} {lon:>9} {elev:>6} {state:<2} {name:<30} {gsn:<3} {hcn:<3} {wmo:<5}"
    return line


def lines(spark, items):
    return spark.createDataFrame([(x,) for x in items], "line string")


def test_validation_keeps_times_and_nulls_bad_dates(spark):
    df = daily_rows(
        spark,
        [
            ("A", "20170101", "TMAX", 10.0, None, "0700", 2017),
            ("A", "20170102", "TMAX", None, None, "2400", 2017),
            ("A", "20170230", "TMAX", 1.0, None, None, 2017),
            ("A", "2017011", "TMAX", 1.0, None, None, 2017),
            ("A", "00000000", "TMAX", 1.0, None, None, 2017),
        ],
    )
    got = df.select("obs_date", "value", "obs_time", "year").collect()
    assert df.count() == 5
    assert sorted(r.obs_time for r in got if r.obs_time is not None) == ["0700", "2400"]
    assert sum(1 for r in got if r.obs_date is None) == 3
    assert all(r.year is None for r in got if r.obs_date is None)
    assert any(r.value is None and r.obs_date == D(2017, 1, 2) and r.year == 2017 for r in got)


def test_enrichment_keeps_unknown_country_blank_state_and_no_inventory(spark):
    st_lines = lines(spark, [station_line("ZZ000000001", "1.0", "2.0"), station_line("US000000001", "3.0", "4.0", state="CO")])
    countries = spark.createDataFrame([("US", "United States")], "country_code string, country_name string")
    states = spark.createDataFrame([("CO", "COLORADO")], "state_code string, state_name string")
    inv = spark.createDataFrame([("US000000001", 3.0, 4.0, "PRCP", 1990, 2000)], "station_id string, latitude double, longitude double, element string, first_year int, last_year int")
    out = {r.station_id: r for r in stations.enrich_stations(parse_stations(st_lines), countries, states, inv).collect()}
    assert out["ZZ000000001"].country_name is None and out["ZZ000000001"].state_name is None
    assert out["ZZ000000001"].core_count is None and out["ZZ000000001"].first_year is None
    assert out["US000000001"].state_name == "COLORADO" and out["US000000001"].core_count == 1


def test_failed_quality_flags(spark):
    df = daily_rows(spark, [("A", "20000101", "PRCP", 1.0, q, None, 2000) for q in ["D", "X", "Z", None]])
    assert sorted(r.quality_flag for r in quality.failed_quality_checks(df).collect()) == ["D", "X"]


def test_repeated_inventory_lines_count_once(spark):
    inv = spark.createDataFrame(
        [("A", "PRCP", 1990, 2000), ("A", "PRCP", 1990, 2000)], "station_id string, element string, first_year int, last_year int"
    )
    s = stations.inventory_summary(inv).first()
    assert (s.core_count, s.other_count, s.distinct_count) == (1, 0, 1)
    assert [r.station_id for r in stations.precipitation_only_stations(inv).collect()] == ["A"]


def test_unknown_station_is_an_orphan_and_a_null_country(spark):
    daily = daily_rows(spark, [("QQ000000001", "20000101", "PRCP", 5.0, None, None, 2000)])
    known = spark.createDataFrame([("US000000001",)], "station_id string")
    assert quality.orphan_observations(daily, known).count() == 1
    st = spark.createDataFrame([("US000000001", "US", "United States")], "station_id string, country_code string, country_name string")
    r = rainfall.rainfall_by_country_year(daily, st).first()
    assert r.country_name is None and r.country_code is None and r.avg_rainfall == 5.0


def test_only_tmin_only_days_are_unpaired(spark):
    daily = daily_rows(
        spark,
        [
            ("A", "20000101", "TMIN", 1.0, None, None, 2000),
            ("A", "20000101", "TMAX", 2.0, None, None, 2000),
            ("A", "20000102", "TMIN", 1.0, None, None, 2000),
            ("A", "20000103", "TMAX", 1.0, None, None, 2000),
            ("A", "20000104", "TMIN", 1.0, None, None, 2000),
            ("A", "20000104", "TMAX", None, None, None, 2000),
        ],
    )
    assert [r.obs_date for r in quality.unpaired_observations(daily).collect()] == [D(2000, 1, 2)]


def test_country_rainfall_is_a_mean_of_yearly_means(spark):
    yearly = spark.createDataFrame(
        [(2000, "X", "XX", 20.0), (2001, "X", "XX", 100.0)], "year int, country_name string, country_code string, avg_rainfall double"
    )
    assert rainfall.rainfall_by_country(yearly).first().avg_rainfall == 60.0


def test_yearly_temperature_needs_both_elements(spark):
    obs = daily_rows(
        spark,
        [
            ("A", "20000101", "TMIN", 50.0, None, None, 2000),
            ("A", "20000102", "TMIN", 70.0, None, None, 2000),
            ("A", "20000103", "TMAX", 200.0, None, None, 2000),
            ("A", "20010101", "TMIN", 10.0, None, None, 2001),
        ],
    )
    rows = temperature.yearly_temperature(obs).collect()
    assert [(r.year, r.avg_tmin_c, r.avg_tmax_c) for r in rows] == [(2000, 6.0, 20.0)]


@pytest.mark.parametrize(
    "a, b, km",
    [((60, 0), (60, 1), 55.6), ((0, 179.5), (0, -179.5), 111.19), ((0, 0), (0, 180), 20015.09), ((0, 0), (None, 1), None)],
)
def test_haversine(spark, a, b, km):
    vals = tuple(None if x is None else float(x) for x in (*a, *b))
    df = spark.createDataFrame([vals], "la1 double, lo1 double, la2 double, lo2 double")
    got = df.select(F.round(haversine_km(lat1="la1", lon1="lo1", lat2="la2", lon2="lo2"), 2).alias("d")).first().d
    assert got == km


def test_wind_vectors_never_pair_across_stations(spark):
    wnd = spark.createDataFrame(
        [("A", D(2000, 1, 1), "AWND", 30.0, 2000), ("A", D(2000, 1, 1), "AWDR", 90.0, 2000), ("B", D(2000, 1, 1), "AWND", 40.0, 2000)],
        "station_id string, obs_date date, element string, value double, year int",
    )
    assert [(r.station_id, r.speed, r.direction) for r in wind.wind_vectors(wnd, 2000).collect()] == [("A", 30.0, 90.0)]


def test_iso_crosswalk(spark):
    df = spark.createDataFrame([("AS",), ("ZZ",), (None,)], "country_code string")
    iso = spark.createDataFrame([("AS", "AUS"), ("US", "USA")], "fips_code string, iso3 string")
    got = {r.country_code: r.iso3 for r in rainfall.with_iso3(df, iso).collect()}
    assert got == {"AS": "AUS", "ZZ": None, None: None}


def test_wind_rose_sectors(spark):
    vec = spark.createDataFrame([("A", float(d), 5.0) for d in [0, 14, 345, 360, 15, 344]], "station_id string, direction double, speed double")
    rose = {r.sector: r.day_count for r in wind.wind_rose(vec.withColumn("obs_date", F.lit(None))).collect()}
    assert rose == {0: 4, 1: 1, 11: 1}


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in [2, 3, 6, 11, 12]], "m int")
    assert [r.s for r in df.select(season("m").alias("s")).collect()] == [4, 1, 2, 3, 4]


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(f"S{i % 13}", D(2000, 1, 1) + dt.timedelta(days=i), float(i % 50), 1 + i % 4) for i in range(2000)]
    df = spark.createDataFrame(rows, "station_id string, obs_date date, value double, season int")
    one = model.season_sample_split(df.coalesce(1)).collect()
    seven = model.season_sample_split(df.repartition(7)).collect()
    assert sorted(one) == sorted(seven) and len(one) == 500
    assert sum(1 for r in one if r.split == "train") == 300


def test_knn_ties(spark):
    train = spark.createDataFrame([(10.0, 2), (12.0, 1), (13.0, 2)], "value double, season int")
    test = spark.createDataFrame([(1, 11.0, 4)], "sample_rank int, value double, season int")
    assert model.knn_classify(train, test, 1).first().predicted == 1
    assert model.knn_classify(train, test, 3).first().predicted == 2


def test_heat_wave_runs(spark):
    # Made-up January records over two years: 100 every day, 300 on 2000-01-10..11 and 2001-01-20..23.
    rows = []
    for year in (2000, 2001):
        for day in range(1, 32):
            hot = (year == 2000 and day in (10, 11)) or (year == 2001 and 20 <= day <= 23)
            rows.append(("H", f"{year}01{day:02d}", "TMAX", 300.0 if hot else 100.0, None, None, year))
    waves = temperature.station_heat_waves(daily_rows(spark, rows)).collect()
    assert [(w.start_date, w.end_date, w.days, w.peak_tmax) for w in waves] == [(D(2001, 1, 20), D(2001, 1, 23), 4, 300.0)]


def test_dry_and_wet_runs_break_on_missing_days(spark):
    # Made-up days: dry 1-3, wet 4-5, (6 missing), dry 7-8, wet 9.
    values = {1: 0.0, 2: 5.0, 3: 0.0, 4: 12.0, 5: 30.0, 7: 0.0, 8: 0.0, 9: 10.0}
    rows = [("W", f"200003{d:02d}", "PRCP", v, None, None, 2000) for d, v in values.items()]
    r = rainfall.consecutive_dry_wet_days(daily_rows(spark, rows)).first()
    assert (r.max_dry_run, r.max_wet_run) == (3, 2)


def test_hemisphere_seasons(spark):
    df = spark.createDataFrame([(1, -10.0), (2, -10.0), (3, -0.5), (4, -80.0), (1, 10.0), (3, None)], "season int, lat double")
    got = [r.s for r in df.select(model.hemisphere_season("season", "lat").alias("s")).collect()]
    assert got == [3, 4, 1, 2, 1, 3]


def test_sketch_quartiles_are_data_values(spark):
    rows = spark.createDataFrame([(1 + i % 2, float(i)) for i in range(101)], "season int, value double")
    exact = {r.season: r for r in model.speed_summary_by_season(rows).collect()}
    approx = {r.season: r for r in model.speed_summary_by_season(rows, exact=False).collect()}
    for s in (1, 2):
        assert approx[s].min_speed == exact[s].min_speed and approx[s].max_speed == exact[s].max_speed
        assert abs(approx[s].median - exact[s].median) <= 2.0


def test_round_half_up_matches_ieee_arithmetic(spark):
    import math

    from wxarchive.functions import round_half_up

    values = [16.2515625, 0.00625, 2.5e-7, -1.25, 123.4564999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_up("x", 6).alias("y")).collect()]
    assert got == [math.floor(v * 1e6 + 0.5) / 1e6 for v in values]


def test_elements_with_one_and_without_another(spark):
    rows = [(1, ["TMIN", "PRCP"]), (2, ["TMIN", "TMAX"]), (3, []), (4, None)]
    found = spark.createDataFrame(rows, "id int, elements array<string>").where(has_without("elements", "TMIN", "TMAX"))
    assert [r.id for r in found.collect()] == [1]


def test_grid_cells_use_places_that_stations_had(spark):
    daily = daily_rows(spark, [("A", "20200101", "TMAX", 100.0, None, None, 2020), ("B", "20200101", "TMAX", 200.0, None, None, 2020)])
    places = [("A", 1.0, 52.0), ("A", 11.0, 2.0), ("B", 1.0, 180.0), ("C", None, 1.0)]
    found = temperature.gridded_yearly_means(daily, spark.createDataFrame(places, "station_id string, latitude double, longitude double"))
    assert {tuple(r) for r in found.collect()} == {(0.0, 50.0, 2020, 1, 10.0), (0.0, -180.0, 2020, 1, 20.0)}
