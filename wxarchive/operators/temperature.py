"""Temperature jobs: the country extract, yearly means, daily ranges, extremes,
climatologies and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions import country_code, days_in_year, from_tenths, in_country, observation_month, round_half_up
from wxarchive.operators.joins import bounded_broadcast
from wxarchive.schema import CORE_ELEMENTS, DAILY_COLUMNS, ENRICHED_STATION_COLUMNS


def country_temperatures(daily: DataFrame, st: DataFrame, code: str = "NZ", elements=("TMAX", "TMIN")) -> DataFrame:
    """Daily maximum and minimum temperature rows of one country's stations with the 17
    station attributes. The country is chosen by the code in the station id, so
    territories with other codes are excluded. The selected stations are broadcast
    (after a size check) and the facts are filtered in the scan."""
    stations = st.where(F.col("country_code") == F.lit(code)).distinct()
    obs = daily.where(F.col("element").isin(*elements) & in_country("station_id", code))
    joined = obs.join(bounded_broadcast(stations), "station_id", "inner")
    return joined.select(*ENRICHED_STATION_COLUMNS, *[c for c in DAILY_COLUMNS if c != "station_id"])


def year_coverage(obs: DataFrame, by: str = "country_name") -> DataFrame:
    """First and last non-null year per value of ``by``."""
    return obs.groupBy(by).agg(F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))


def _yearly_means(obs: DataFrame, keys) -> DataFrame:
    out = obs.where(F.col("year").isNotNull()).groupBy(*keys).agg(
        F.count_if(F.col("element") == "TMIN").alias("_n_tmin"),
        F.count_if(F.col("element") == "TMAX").alias("_n_tmax"),
        from_tenths(F.avg(F.when(F.col("element") == "TMIN", F.col("value")))).alias("avg_tmin_c"),
        from_tenths(F.avg(F.when(F.col("element") == "TMAX", F.col("value")))).alias("avg_tmax_c"),
    )
    return out.where((F.col("_n_tmin") > 0) & (F.col("_n_tmax") > 0)).select(*keys, "avg_tmin_c", "avg_tmax_c")


def yearly_temperature(obs: DataFrame) -> DataFrame:
    """Mean minimum and maximum temperature per year in degrees Celsius, pooled over all
    rows; years lacking rows of either element are left out. One aggregate, no join."""
    return _yearly_means(obs, ["year"])


def station_yearly_temperature(obs: DataFrame, station_ids=None) -> DataFrame:
    """``yearly_temperature`` for each station (optionally only the given ones)."""
    if station_ids is not None:
        obs = obs.where(F.col("station_id").isin(*station_ids))
    return _yearly_means(obs, ["station_id", "year"])


def daily_temperature_range(daily: DataFrame) -> DataFrame:
    """Per station-day with a non-null maximum and minimum: their means and the range."""
    rows = daily.where(F.col("obs_date").isNotNull() & F.col("element").isin("TMAX", "TMIN") & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "obs_date").agg(
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    return per_day.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).withColumn(
        "range_tenths", F.col("tmax") - F.col("tmin")
    )


def country_year_extremes(daily: DataFrame) -> DataFrame:
    """Highest maximum and lowest minimum temperature per country and year, with the
    station and date holding each; ties go to the smallest station, then the earliest date.

    The extreme values come from a hash aggregate. Only the rows that hold one of them are then
    compared by station and date, so the observations are neither sorted nor shuffled.
    """
    rows = daily.where(F.col("value").isNotNull() & F.col("obs_date").isNotNull() & F.col("element").isin("TMAX", "TMIN"))
    rows = rows.withColumn("country_code", country_code("station_id"))
    highest = F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("highest")
    lowest = F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("lowest")
    extremes = rows.groupBy("country_code", "year").agg(highest, lowest).checkpoint()
    rows = rows.join(bounded_broadcast(extremes), ["country_code", "year"]).where(
        F.col("value") == F.when(F.col("element") == "TMAX", F.col("highest")).otherwise(F.col("lowest"))
    )
    hot = F.when(F.col("element") == "TMAX", F.struct((-F.col("value")).alias("k"), "station_id", "obs_date", "value"))
    cold = F.when(F.col("element") == "TMIN", F.struct(F.col("value").alias("k"), "station_id", "obs_date", "value"))
    agg = rows.groupBy("country_code", "year").agg(F.min(hot).alias("hot"), F.min(cold).alias("cold"))
    return agg.select(
        "country_code",
        F.col("year").cast("int").alias("year"),
        F.col("hot.value").alias("max_tmax"),
        F.col("hot.station_id").alias("max_tmax_station"),
        F.col("hot.obs_date").alias("max_tmax_date"),
        F.col("cold.value").alias("min_tmin"),
        F.col("cold.station_id").alias("min_tmin_station"),
        F.col("cold.obs_date").alias("min_tmin_date"),
    )


def monthly_station_climatology(daily: DataFrame, elements=("TMAX", "TMIN", "PRCP")) -> DataFrame:
    """Long-term mean raw value per station, element and calendar month."""
    rows = daily.where(F.col("element").isin(*elements) & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy("station_id", "element", observation_month("obs_date").alias("month")).agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_values")
    )


def station_completeness_by_year(daily: DataFrame, core=CORE_ELEMENTS) -> DataFrame:
    """Share of the year's calendar days on which each station reported each core element.

    Repeated rows of one day are collapsed by a first aggregate (combined map-side), and
    the days are then counted per station, element and year.
    """
    rows = daily.where(F.col("element").isin(*core) & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    days = rows.select("station_id", "element", "year", "obs_date").distinct()
    per_year = days.groupBy("station_id", "element", "year").agg(F.count(F.lit(1)).alias("days_reported"))
    return per_year.select(
        "station_id",
        "element",
        F.col("year").cast("int").alias("year"),
        "days_reported",
        days_in_year("year").alias("days_in_year"),
        (F.col("days_reported") / days_in_year("year")).alias("completeness"),
    )


def monthly_anomalies(daily: DataFrame, elements=("TMAX", "TMIN")) -> DataFrame:
    """Each station's monthly mean of each element against its long-term mean for that
    calendar month (all its daily values of that month over all years).

    Daily rows are reduced to sums and counts per station, element, year and month; the
    long-term mean is a window over those monthly rows per (station, element, month),
    a group of at most one row per year.
    """
    rows = daily.where(F.col("element").isin(*elements) & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    monthly = rows.groupBy("station_id", "element", "year", observation_month("obs_date").alias("month")).agg(
        F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("n_values")
    )
    w = Window.partitionBy("station_id", "element", "month")
    clim = F.sum("_sum").over(w) / F.sum("n_values").over(w)
    out = monthly.select(
        "station_id",
        "element",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        (F.col("_sum") / F.col("n_values")).alias("monthly_mean"),
        clim.alias("climatology_mean"),
        "n_values",
    )
    return out.withColumn("anomaly", F.col("monthly_mean") - F.col("climatology_mean"))


def snow_season_summary(daily: DataFrame) -> DataFrame:
    """Per station and snow season (July to June, named by the year it starts): the first
    and last day with snow on the ground (SNWD > 0), the number of such days, and the
    season's total snowfall (SNOW, mm). One grouped aggregate, combined map-side."""
    rows = daily.where(F.col("element").isin("SNOW", "SNWD") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    season_year = F.when(F.month("obs_date") >= 7, F.year("obs_date")).otherwise(F.year("obs_date") - 1)
    cover = F.when((F.col("element") == "SNWD") & (F.col("value") > 0), F.col("obs_date"))
    return rows.groupBy("station_id", season_year.cast("int").alias("season_start_year")).agg(
        F.min(cover).alias("first_snow_cover"),
        F.max(cover).alias("last_snow_cover"),
        F.count_distinct(cover).alias("snow_cover_days"),
        F.sum(F.when(F.col("element") == "SNOW", F.col("value"))).alias("total_snowfall"),
    )


def station_temperature_trend(daily: DataFrame, element: str = "TMAX", min_days: int = 1, min_years: int = 10) -> DataFrame:
    """Least-squares trend of each station's yearly mean ``element`` (degrees Celsius per
    decade), over the years with at least ``min_days`` reported days, for stations with
    at least ``min_years`` such years. By default every year with data counts; set
    ``min_days`` (e.g. 300) to keep only well-covered years.

    Yearly means come from one grouped aggregate; the slope is Spark's ``regr_slope``
    aggregate over at most one row per year of a station, so nothing is collected.
    """
    rows = daily.where((F.col("element") == element) & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "year", "obs_date").agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    yearly = (
        per_day.groupBy("station_id", "year")
        .agg((F.sum("s") / F.sum("n")).alias("mean_tenths"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= int(min_days))
    )
    trend = yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.regr_slope("mean_tenths", F.col("year").cast("double")).alias("slope"),
    )
    # tenths of a degree per year equals degrees per decade
    return trend.where(F.col("n_years") >= int(min_years)).select(
        "station_id", "n_years", "first_year", "last_year", round_half_up("slope", 6).alias("trend_c_per_decade")
    )


def station_heat_waves(daily: DataFrame, quantile: float = 0.9, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days on which a station's daily maximum
    (the mean of that day's TMAX values) exceeds the station's ``quantile`` of daily
    maxima for the same calendar month over all years.

    The thresholds are exact percentiles per station and calendar month, groups of at
    most one value per day of that month in the record. Runs are found by the
    gaps-and-islands rule (date minus its rank is constant along a run) with a window
    per station over its hot days only.
    """
    rows = daily.where((F.col("element") == "TMAX") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "obs_date").agg(F.avg("value").alias("tmax"))
    per_day = per_day.withColumn("month", observation_month("obs_date"))
    limits = per_day.groupBy("station_id", "month").agg(F.percentile("tmax", float(quantile)).alias("limit"))
    hot = per_day.join(limits, ["station_id", "month"]).where(F.col("tmax") > F.col("limit"))
    w = Window.partitionBy("station_id").orderBy("obs_date")
    runs = hot.withColumn("run", F.date_sub("obs_date", F.row_number().over(w)))
    waves = runs.groupBy("station_id", "run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("tmax").alias("peak_tmax"),
    )
    return waves.where(F.col("days") >= int(min_days)).select("station_id", "start_date", "end_date", "days", "peak_tmax")


def frost_dates(daily: DataFrame) -> DataFrame:
    """Per station and year with minimum temperatures: the last frost of the first half of
    the year, the first frost of the second half, and the frost-free days between them
    (northern-hemisphere convention). A day freezes when the mean of its TMIN values is
    below 0 degrees C. One grouped aggregate, combined map-side."""
    rows = daily.where((F.col("element") == "TMIN") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "year", "obs_date").agg(F.avg("value").alias("tmin"))
    frost = F.col("tmin") < 0
    first_half = F.month("obs_date") <= 6
    out = per_day.groupBy("station_id", "year").agg(
        F.max(F.when(frost & first_half, F.col("obs_date"))).alias("last_spring_frost"),
        F.min(F.when(frost & ~first_half, F.col("obs_date"))).alias("first_autumn_frost"),
    )
    return out.select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        "last_spring_frost",
        "first_autumn_frost",
        (F.datediff("first_autumn_frost", "last_spring_frost") - 1).alias("frost_free_days"),
    )


def degree_days(daily: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per station and year against ``base_c`` degrees C.

    A day counts when it has both a maximum and a minimum (each the mean of that day's
    values); its mean temperature is their average. Heating adds max(0, base - mean),
    cooling max(0, mean - base); totals are rounded to 4 decimals. Two grouped aggregates,
    both combined map-side.
    """
    rows = daily.where(F.col("element").isin("TMAX", "TMIN") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "year", "obs_date").agg(
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    mean_c = from_tenths((F.col("tmax") + F.col("tmin")) / 2.0)
    days = per_day.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).withColumn("t", mean_c)
    base = F.lit(float(base_c))
    return days.groupBy("station_id", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        round_half_up(F.sum(F.greatest(base - F.col("t"), F.lit(0.0))), 4).alias("heating_degree_days"),
        round_half_up(F.sum(F.greatest(F.col("t") - base, F.lit(0.0))), 4).alias("cooling_degree_days"),
    )


def station_climate_indices(daily: DataFrame) -> DataFrame:
    """Standard yearly climate indices per station, from daily maxima, minima and
    precipitation (each day's value being the mean of that day's rows):

    frost days (TMIN < 0 C), icing days (TMAX < 0 C), summer days (TMAX > 25 C), tropical
    nights (TMIN > 20 C), the year's highest maximum and lowest minimum (C), the wettest
    day (mm), days with at least 10 mm, wet days (at least 1 mm) and the simple daily
    intensity index (mean precipitation of wet days, mm, 4 decimals).

    Days are combined per station-day, then counted per station-year; both aggregates
    combine map-side.
    """
    rows = daily.where(F.col("element").isin("TMAX", "TMIN", "PRCP") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "year", "obs_date").agg(
        *[F.avg(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in ("TMAX", "TMIN", "PRCP")]
    )
    tmax, tmin, prcp = F.col("tmax"), F.col("tmin"), F.col("prcp")
    wet = prcp >= 10
    out = per_day.groupBy("station_id", F.col("year").cast("int").alias("year")).agg(
        F.count_if(tmin < 0).alias("frost_days"),
        F.count_if(tmax < 0).alias("icing_days"),
        F.count_if(tmax > 250).alias("summer_days"),
        F.count_if(tmin > 200).alias("tropical_nights"),
        from_tenths(F.max(tmax)).alias("txx_c"),
        from_tenths(F.min(tmin)).alias("tnn_c"),
        from_tenths(F.max(prcp)).alias("rx1day_mm"),
        F.count_if(prcp >= 100).alias("r10mm_days"),
        F.count_if(wet).alias("wet_days"),
        F.sum(F.when(wet, prcp)).alias("_wet_total"),
    )
    sdii = F.when(F.col("wet_days") > 0, round_half_up(from_tenths(F.col("_wet_total") / F.col("wet_days")), 4))
    return out.withColumn("sdii_mm", sdii).drop("_wet_total")


def gridded_yearly_means(daily: DataFrame, stations: DataFrame, element: str = "TMAX", cell_degrees: float = 5.0) -> DataFrame:
    """Yearly mean of ``element`` (degrees C) on a latitude-longitude grid: each station's
    yearly mean of its daily values, then the plain mean over the stations of a cell, so a
    station that reports often weighs no more than one that reports rarely.

    Cells are named by their south-west corner; longitude 180 is -180. The mean is rounded to 6
    decimals. Stations without coordinates are left out; one that is listed at several places
    counts at the southernmost, then westernmost. Station positions join by a size-checked
    broadcast; the aggregates of daily rows combine map-side.
    """
    rows = daily.where((F.col("element") == element) & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    station_year = rows.groupBy("station_id", "year").agg(F.avg("value").alias("station_mean"))
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    position = (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("station_id")
        .agg(F.min(F.struct("latitude", longitude.alias("longitude"))).alias("place"))
        .select("station_id", "place.*")
    )
    step = float(cell_degrees)
    cells = position.select(
        "station_id",
        (F.floor(F.col("latitude") / step) * step).alias("cell_lat"),
        (F.floor(F.col("longitude") / step) * step).alias("cell_lon"),
    )
    placed = station_year.join(bounded_broadcast(cells), "station_id", "inner")
    return placed.groupBy("cell_lat", "cell_lon", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("stations"),
        round_half_up(from_tenths(F.avg("station_mean")), 6).alias("mean_c"),
    )
