"""Rainfall jobs: country and year means, country means, the map table, station totals
and rolling sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.joins import lookup_join


def station_countries(st: DataFrame) -> DataFrame:
    """Station id to country code and name, repeats taken once.

    Only these three columns are kept before de-duplicating, so any station table that
    carries them (the parsed list with its country joined on is enough) can be passed,
    and the lookup stays one narrow row per station.
    """
    return st.select("station_id", "country_code", "country_name").distinct()


def rainfall_by_country_year(daily: DataFrame, st: DataFrame) -> DataFrame:
    """Mean daily precipitation (raw tenths of mm) per year and country.

    Precipitation rows are filtered in the scan and given their country by a broadcast
    lookup (size-checked), so the facts are only shuffled once, already reduced by the
    partial aggregate. Unknown stations form a group with null country.
    """
    prcp = daily.where(F.col("element") == "PRCP").select("station_id", "year", "value")
    joined = lookup_join(prcp, station_countries(st), "station_id", "left")
    return (
        joined.groupBy("year", "country_name", "country_code")
        .agg(F.avg("value").alias("avg_rainfall"))
        .select(F.col("year").cast("int"), "country_name", "country_code", "avg_rainfall")
    )


def rainfall_by_country(yearly: DataFrame) -> DataFrame:
    """Unweighted mean of each country's yearly means (every year weighs the same), to 6
    decimals, wettest first."""
    return (
        yearly.groupBy("country_code", "country_name")
        .agg(F.round(F.avg("avg_rainfall"), 6).alias("avg_rainfall"))
        .orderBy(F.col("avg_rainfall").desc_nulls_last(), F.col("country_code").asc_nulls_last())
    )


def with_iso3(df: DataFrame, crosswalk: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Adds the ISO alpha-3 code of each FIPS country code; null when unmapped."""
    iso = crosswalk.select(F.col("fips_code").alias(code_col), "iso3").groupBy(code_col).agg(F.min("iso3").alias("iso3"))
    return lookup_join(df, iso, code_col, "left")


#: Days of a year that one number holds, a bit each, and how many numbers hold a year.
MASK_DAYS, MASKS = 62, 6


def day_masks(counted: Column) -> Column:
    """The days of a year (``obs_date``) with a ``counted`` row, as bits of a group's ``MASKS`` numbers.

    Its size doesn't depend on the number of days, so days needn't be groups of their own.
    """
    day = F.dayofyear("obs_date") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % MASK_DAYS)
    place = F.floor(day / MASK_DAYS)
    return F.array(*[F.coalesce(F.bit_or(F.when(counted & (place == i), bit)), F.lit(0)) for i in range(MASKS)])


def longest_run(masks: Column) -> Column:
    """The most successive days in ``day_masks``."""
    days = F.concat(*[F.lpad(F.bin(masks[i]), MASK_DAYS, "0") for i in reversed(range(MASKS))])
    return F.array_max(F.transform(F.split(days, "0+"), F.length)).cast("bigint")


def annual_precipitation_per_station(daily: DataFrame) -> DataFrame:
    """Yearly precipitation total and number of reporting days per station.

    Repeats add up and a day counts once. Rows are combined map-side into one row per
    station-year, so a station with a large share of the rows does not land whole in one task.
    """
    rows = daily.where((F.col("element") == "PRCP") & F.col("year").isNotNull())
    yearly = rows.groupBy("station_id", "year").agg(F.sum("value").alias("total_prcp"), day_masks(F.col("value").isNotNull()).alias("days"))
    reported = F.aggregate("days", F.lit(0), lambda n, mask: n + F.bit_count(mask))
    return yearly.select("station_id", F.col("year").cast("int"), F.col("total_prcp").cast("double"), reported.cast("bigint").alias("days_reported"))


def rolling_precipitation(daily: DataFrame, days: int = 7) -> DataFrame:
    """Precipitation summed over the ``days`` calendar days ending on each reported day.

    Values are first summed per station-day (the shuffle key includes the date, so busy
    stations spread). The window then runs per station over at most one row per calendar
    day, a group bounded by the length of the record, not by the number of deliveries.
    """
    rows = daily.where((F.col("element") == "PRCP") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "obs_date").agg(F.sum("value").alias("day_total"))
    day_number = F.unix_date(F.col("obs_date")).cast("long")
    w = Window.partitionBy("station_id").orderBy(day_number).rangeBetween(-(int(days) - 1), 0)
    return per_day.select("station_id", "obs_date", F.sum("day_total").over(w).alias(f"prcp_{days}day"))


def precipitation_return_levels(daily: DataFrame, periods=(2, 5, 10), min_years: int = 10) -> DataFrame:
    """Per station: the yearly maxima of daily precipitation and their empirical return
    levels, the (1 - 1/T) quantile of the yearly maxima (linear interpolation) for each
    return period T in years. Stations need ``min_years`` years with data.

    A day's precipitation is the mean of its values, so repeated deliveries of one day do
    not inflate it. Days and years are combined map-side; the quantiles are exact over at
    most one value per year of a station's record.
    """
    rows = daily.where((F.col("element") == "PRCP") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "year", "obs_date").agg(F.avg("value").alias("day_prcp"))
    yearly = per_day.groupBy("station_id", "year").agg(F.max("day_prcp").alias("year_max"))
    probs = [1.0 - 1.0 / float(t) for t in periods]
    out = yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max("year_max").alias("max_daily_prcp"),
        F.percentile("year_max", probs).alias("levels"),
    )
    return out.where(F.col("n_years") >= int(min_years)).select(
        "station_id", "n_years", "max_daily_prcp", *[F.col("levels")[i].alias(f"rl_{t}y") for i, t in enumerate(periods)]
    )


def consecutive_dry_wet_days(daily: DataFrame, wet_tenths_mm: float = 10) -> DataFrame:
    """Per station and year: the longest run of consecutive dry days (precipitation below
    1 mm) and of consecutive wet days (at least 1 mm). Only reported days count, so a day
    without a value ends a run; runs are counted within the calendar year.

    A day's precipitation is the mean of its values. The dry and the wet days of a
    station's year are kept as bits, so its days are neither sorted nor moved again.
    """
    rows = daily.where((F.col("element") == "PRCP") & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "obs_date").agg(F.avg("value").alias("prcp"))
    wet = F.col("prcp") >= float(wet_tenths_mm)
    yearly = per_day.groupBy("station_id", F.year("obs_date").alias("year")).agg(day_masks(~wet).alias("dry"), day_masks(wet).alias("wet"))
    return yearly.select("station_id", "year", longest_run(F.col("dry")).alias("max_dry_run"), longest_run(F.col("wet")).alias("max_wet_run"))
