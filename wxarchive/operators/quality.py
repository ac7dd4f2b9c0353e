"""Data-quality views of the daily archive: failed checks, unknown stations, unpaired
temperature days, repeated deliveries and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions import parse_obs_date
from wxarchive.operators.census import in_any_network
from wxarchive.operators.joins import bounded_broadcast
from wxarchive.schema import CORE_ELEMENTS, FAILED_QUALITY_FLAGS

KEY = ("station_id", "obs_date", "element")


def select_observations(daily: DataFrame, elements=None, year=None, station_ids=None) -> DataFrame:
    """Observations of the given elements, year(s) and stations; each filter is optional.

    The predicates are plain IN and equality tests, so they reach the Parquet scan.
    """
    out = daily
    if elements is not None:
        out = out.where(F.col("element").isin(*([elements] if isinstance(elements, str) else elements)))
    if year is not None:
        years = [year] if isinstance(year, int) else list(year)
        out = out.where(F.col("year").isin(*years))
    if station_ids is not None:
        out = out.where(F.col("station_id").isin(*station_ids))
    return out


def enrich_observations(daily: DataFrame, st: DataFrame) -> DataFrame:
    """Every observation with its station's country, state and position; null when the
    station is unknown. The station side (repeats taken once) is broadcast after a size
    check, so the observations are scanned and never shuffled."""
    attrs = st.select("station_id", "country_code", "country_name", "state_code", "latitude", "longitude", "elevation").distinct()
    return daily.join(bounded_broadcast(attrs), "station_id", "left")


def failed_quality_checks(daily: DataFrame, flags=FAILED_QUALITY_FLAGS) -> DataFrame:
    """Observations whose quality flag is one of ``flags``; null flags are not failures."""
    return daily.where(F.col("quality_flag").isin(*flags))


def orphan_observations(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations whose station id matches no station line (an anti join)."""
    ids = stations.select("station_id").distinct()
    return daily.join(bounded_broadcast(ids), "station_id", "left_anti")


def station_day_flags(daily: DataFrame, elements=("TMAX", "TMIN")) -> DataFrame:
    """Per station-day with a valid date, whether each of ``elements`` has a row that day.

    Filters to the elements first and aggregates booleans, which keeps a hash aggregate
    with map-side combining; the shuffle key includes the date, so one busy station
    spreads over many tasks.
    """
    rows = daily.where(F.col("obs_date").isNotNull() & F.col("element").isin(*elements))
    return rows.groupBy("station_id", "obs_date").agg(
        *[F.bool_or(F.col("element") == e).alias(f"has_{e.lower()}") for e in elements]
    )


def elements_per_station_day(daily: DataFrame, elements=("TMAX", "TMIN")) -> DataFrame:
    """The sorted set of ``elements`` reported on each station-day having any of them."""
    ordered = sorted(elements)
    flags = station_day_flags(daily, ordered)
    arr = F.array_compact(F.array(*[F.when(F.col(f"has_{e.lower()}"), F.lit(e)) for e in ordered]))
    return flags.select("station_id", "obs_date", arr.alias("elements"))


def unpaired_observations(daily: DataFrame, present: str = "TMIN", absent: str = "TMAX") -> DataFrame:
    """Station-days with a ``present`` row and no ``absent`` row; null values still count."""
    flags = station_day_flags(daily, (present, absent))
    return flags.where(F.col(f"has_{present.lower()}") & ~F.col(f"has_{absent.lower()}")).select("station_id", "obs_date")


def unpaired_stations(daily: DataFrame, present: str = "TMIN", absent: str = "TMAX") -> DataFrame:
    """Distinct stations with at least one unpaired day."""
    return unpaired_observations(daily, present, absent).select("station_id").distinct()


def unpaired_network_stations(unpaired: DataFrame, st: DataFrame) -> DataFrame:
    """Unpaired stations that belong to GSN, HCN or CRN (a semi join)."""
    networked = st.where(in_any_network()).select("station_id").distinct()
    return unpaired.join(networked, "station_id", "left_semi").select("station_id")


def core_element_frequency(daily: DataFrame, core=CORE_ELEMENTS) -> DataFrame:
    """Rows per core element, most frequent first (repeats, null values and bad dates count)."""
    return (
        daily.where(F.col("element").isin(*core))
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("observation_count"))
        .orderBy(F.desc("observation_count"), F.asc("element"))
    )


def duplicate_observation_report(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct whole rows, keys with several rows, and keys whose
    rows disagree. Dates compare as delivered text.

    Each key's different rows are gathered as a set, which every scan task begins before the one
    shuffle. So even a row repeated a billion times crosses the network once per task.
    """
    key = ("file_year",) + KEY
    # -0.0 and 0.0 are the same value, but not the same member of a set.
    rest = [F.col(c) + 0.0 if t == "double" else F.col(c) for c, t in raw.dtypes if c not in key]
    per_key = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set(F.struct(*rest))).alias("variants"),
    )
    return per_key.groupBy("file_year").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("rows") >= 2).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col("variants") >= 2).cast("bigint").alias("conflicting_keys"),
    )


def late_rows_by_file_year(raw: DataFrame) -> DataFrame:
    """Per file, rows whose (valid) observation year is before the file's year, and the
    largest lag in years."""
    year = F.year(parse_obs_date("obs_date"))
    late = raw.select("file_year", year.alias("year")).where(F.col("year") < F.col("file_year"))
    return late.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.col("file_year") - F.col("year")).cast("int").alias("max_lag_years"),
    )


def inventory_vs_observed_years(inventory: DataFrame, daily: DataFrame) -> DataFrame:
    """Catalogued and observed year spans per (station, element), found in either source.

    Both sides are aggregated to one row per pair first, so the full outer join moves
    only summaries.
    """
    inv = inventory.groupBy("station_id", "element").agg(
        F.min("first_year").cast("int").alias("inv_first_year"),
        F.max("last_year").cast("int").alias("inv_last_year"),
    )
    obs = daily.groupBy("station_id", "element").agg(
        F.min("year").cast("int").alias("obs_first_year"),
        F.max("year").cast("int").alias("obs_last_year"),
    )
    return inv.join(obs, ["station_id", "element"], "full_outer").select(
        "station_id", "element", "inv_first_year", "inv_last_year", "obs_first_year", "obs_last_year"
    )


def station_gap_runs(daily: DataFrame, elements=CORE_ELEMENTS, min_days: int = 1) -> DataFrame:
    """Runs of consecutive calendar days without a reported value, between two reported
    days of the same station and element (gaps inside the reporting span).

    Reported days are first collapsed to one row per (station, element, date), combined
    map-side; the window then runs per station and element over at most one row per
    calendar day, so its groups are bounded by the length of the record.
    """
    days = (
        daily.where(F.col("element").isin(*elements) & F.col("obs_date").isNotNull() & F.col("value").isNotNull())
        .select("station_id", "element", "obs_date")
        .distinct()
    )
    w = Window.partitionBy("station_id", "element").orderBy("obs_date")
    nxt = days.withColumn("next_date", F.lead("obs_date").over(w))
    gaps = nxt.where(F.col("next_date").isNotNull()).select(
        "station_id",
        "element",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "obs_date") - 1).alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") >= int(min_days))
