"""The command-line runner runs a job and writes its result."""

from wxarchive.__main__ import main


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    main(["stations.stations_active_in_year", f"{data_root}/sf0.001", "--param", "year=2000", "--output", f"{scratch}/out"])
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == ["station_id", "first_year", "last_year"]
    assert out.where("first_year > 2000 or last_year < 2000").count() == 0
