"""Wind jobs: the wind extract of a country, the windiest stations, speed and direction
pairs, and the wind rose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.joins import bounded_broadcast
from wxarchive.schema import WIND_DIRECTION, WIND_SPEED


def wind_observations(daily: DataFrame, st: DataFrame, text: str = "United States") -> DataFrame:
    """Daily mean wind speed and direction rows of stations whose country name contains
    ``text`` (territories included), with the country name and code.

    The matching stations are broadcast after a size check; the facts are filtered to
    the two elements in the scan and never shuffled.
    """
    stations = st.where(F.col("country_name").contains(text)).select("station_id", "country_name", "country_code").distinct()
    obs = daily.where(F.col("element").isin(WIND_SPEED, WIND_DIRECTION)).select(
        "station_id", "obs_date", "element", "value", "year"
    )
    return obs.join(bounded_broadcast(stations), "station_id", "inner").select(
        "station_id", "obs_date", "element", "value", "year", "country_name", "country_code"
    )


def windiest_stations(wind: DataFrame, year: int = 2017, k: int = 6) -> DataFrame:
    """The ``k`` stations with the highest mean daily wind speed in ``year``, ranked; ties
    go to the smaller station id. A distributed top-k: each partition keeps its best k."""
    means = (
        wind.where((F.col("element") == WIND_SPEED) & (F.col("year") == int(year)) & F.col("value").isNotNull())
        .groupBy("station_id")
        .agg(F.avg("value").alias("avg_wind_speed"))
    )
    top = means.orderBy(F.desc("avg_wind_speed"), F.asc("station_id")).limit(int(k))
    w = Window.orderBy(F.desc("avg_wind_speed"), F.asc("station_id"))
    return top.select("station_id", "avg_wind_speed", F.row_number().over(w).cast("int").alias("rank"))


def wind_vectors(wind: DataFrame, year: int | None = 2017, station_ids=None) -> DataFrame:
    """Each station-day's speed paired with its direction: an equi-join on station and
    date, so days lacking either element give no row and stations never mix."""
    rows = wind
    if year is not None:
        rows = rows.where(F.col("year") == int(year))
    if station_ids is not None:
        rows = rows.where(F.col("station_id").isin(*station_ids))
    speed = rows.where(F.col("element") == WIND_SPEED).select("station_id", "obs_date", F.col("value").alias("speed"))
    direction = rows.where(F.col("element") == WIND_DIRECTION).select(
        "station_id", "obs_date", F.col("value").alias("direction")
    )
    return speed.join(direction, ["station_id", "obs_date"], "inner").select("station_id", "obs_date", "speed", "direction")


def wind_rose(vectors: DataFrame, sectors: int = 12, speed_step: float = 10) -> DataFrame:
    """Days per station, direction sector and speed band, and their share of the station's days.

    With w = 360 / sectors, sector = floor(((direction + w/2) mod 360) / w), so sector 0
    is centred on north and 360 counts as 0; speed band = floor(speed / speed_step). The
    share's window runs per station over at most sectors x bands aggregated rows.
    """
    width = 360.0 / int(sectors)
    rows = vectors.where(F.col("speed").isNotNull() & F.col("direction").isNotNull())
    binned = rows.select(
        "station_id",
        F.floor(F.pmod(F.col("direction") + F.lit(width / 2.0), F.lit(360.0)) / F.lit(width)).cast("int").alias("sector"),
        F.floor(F.col("speed") / F.lit(float(speed_step))).cast("int").alias("speed_band"),
    )
    counts = binned.groupBy("station_id", "sector", "speed_band").agg(F.count(F.lit(1)).alias("day_count"))
    total = F.sum("day_count").over(Window.partitionBy("station_id"))
    return counts.withColumn("share", F.col("day_count") / total)
