"""Round trips through the file formats, on rows the tests build (all values made up)."""

import gzip
import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wxarchive.plans import climate, stations, wind
from wxarchive.sources import (
    parse_stations,
    read_daily_archive,
    read_daily_years,
    read_stations,
    validate_daily,
    write_daily_archive,
)

YEARLY = {
    1999: ["AA000000001,19991231,PRCP,5,,,S,0700"],
    2000: ["AA000000001,20000101,PRCP,7,T,,S,2400", "AA000000001,20000230,TMAX,,,,S,", "BB000000002,20000102,TMIN,-12,,X,S,"],
    2001: ["BB000000002,20010102,TMIN,3,,,S,", "BB000000002,20010102,TMIN,3,,,S,"],
}


def write_yearly_files(root):
    os.makedirs(root, exist_ok=True)
    for year, lines in YEARLY.items():
        with gzip.open(f"{root}/{year}.csv.gz", "wt") as f:
            f.write("\n".join(lines) + "\n")


def test_yearly_csv_files_read_by_range(spark, scratch):
    write_yearly_files(scratch)
    df = read_daily_years(spark, scratch, 2000, 2001)
    assert df.count() == 5
    assert sorted(r.file_year for r in df.select("file_year").distinct().collect()) == [2000, 2001]
    assert read_daily_years(spark, scratch).count() == 6
    assert read_daily_years(spark, scratch, 1997, 1999).count() == 1
    daily = validate_daily(df)
    bad = daily.where(F.col("obs_date").isNull()).collect()
    assert len(bad) == 1 and bad[0].value is None
    assert {r.obs_time for r in daily.collect()} >= {"2400"}


def test_archive_round_trip_partitioned_by_year(spark, scratch):
    write_yearly_files(f"{scratch}/in")
    daily = validate_daily(read_daily_years(spark, f"{scratch}/in"))
    assert write_daily_archive(daily, f"{scratch}/archive") == 6
    assert rows_of(read_daily_archive(spark, f"{scratch}/archive")) == rows_of(daily)
    assert any(d.startswith("year=") for d in os.listdir(f"{scratch}/archive"))


def test_station_text_file_round_trip(spark, scratch):
    lines = [
        "AA000000001  10.0000   20.0000  100.0 CO ONE                            GSN HCN 12345",
        "BB000000002 -10.5000  -20.2500 -999.9    TWO",
    ]
    with open(f"{scratch}/stations.txt", "w") as f:
        f.write("\n".join(lines) + "\n")
    from_file = read_stations(spark, f"{scratch}/stations.txt")
    from_rows = parse_stations(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert rows_of(from_file) == rows_of(from_rows)
    two = from_file.where("station_id = 'BB000000002'").first()
    assert two.elevation == -999.9 and two.wmo_id == "" and two.state_code == ""


def test_jobs_pass_on_the_chosen_stations(spark, data_root):
    tables = f"{data_root}/sf0.001"
    everywhere = rows_of(stations.stations_by_country_name(spark, tables))
    territories = rows_of(stations.stations_by_country_name(spark, tables, territories_only=True))
    assert territories == [r for r in everywhere if r[2] == "True"] != everywhere
    for job, options in ((wind.wind_rose, {"year": None}), (climate.station_yearly_temperature, {})):
        every = job(spark, tables, **options).collect()
        for chosen in sorted({r.station_id for r in every})[:1]:
            some = job(spark, tables, station_ids=[chosen], **options).collect()
            assert sorted(some) == sorted(r for r in every if r.station_id == chosen)
