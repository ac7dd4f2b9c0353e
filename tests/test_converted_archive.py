"""Jobs give the same results from a converted archive as from the delivered tables."""

import gzip
import os

import pytest

from wxarchive.plans import observations, stations, study

STATIONS = ["NZ000000001", "NZ000000002", "USW00000003", "FR000000004"]


def station_line(name: str, at: int) -> str:
    return f"{name} {-40.5 + at * 20:8.4f} {170.25 - at * 60:9.4f} {at * 10:6.1f} {'NY' if at == 2 else '  '} STATION {at}".ljust(85)


@pytest.fixture()
def raw(scratch):
    """A small made-up archive: two yearly files and four lists, one date of them impossible."""
    os.makedirs(f"{scratch}/raw/daily")
    for year in (2001, 2002):
        rows = [
            f"{name},{year}{month:02}05,{element},{month * 10 + at},,{'D' if month == 3 else ''},7,0700"
            for at, name in enumerate(STATIONS)
            for month in (1, 2, 3)
            for element in ("PRCP", "TMAX", "TMIN", "AWND")
        ]
        with gzip.open(f"{scratch}/raw/daily/{year}.csv.gz", "wt") as file:
            file.write("\n".join([*rows, f"{STATIONS[0]},{year}0230,PRCP,999,,,7,"]) + "\n")
    lists = {
        "stations": [station_line(name, at) for at, name in enumerate(STATIONS)],
        "inventory": [f"{name} {0:8.4f} {0:9.4f} {element} 2001 2002" for name in STATIONS for element in ("PRCP", "TMAX")],
        "countries": ["NZ New Zealand", "US United States", "FR France"],
        "states": ["NY NEW YORK"],
    }
    for name, lines in lists.items():
        with open(f"{scratch}/raw/{name}.txt", "w") as file:
            file.write("\n".join(lines) + "\n")
    return f"{scratch}/raw"


@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_study_of_stored_tables_equals_each_job(spark, scratch, data_root, dataset):
    found = {r.output: r for r in study.study_outputs(spark, f"{data_root}/{dataset}", f"{scratch}/study").collect()}
    for name, column in (("stations_per_state", "station_count"), ("build_enriched_stations", "elevation")):
        job = study.OUTPUTS[name][0]
        rows = job(spark, f"{data_root}/{dataset}", out_dir=f"{scratch}/{name}").collect()
        assert (found[name].row_count, found[name].control_total) == (len(rows), pytest.approx(sum(r[column] or 0 for r in rows)))
