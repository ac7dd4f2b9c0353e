"""Column expressions used across the archive's jobs.

All of them are built from Spark's built-in functions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxarchive.schema import EARTH_RADIUS_KM, SEASON_BY_MONTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_field(line: Column | str, start: int, length: int, dtype: str = "string") -> Column:
    """Cut characters ``start``..``start+length-1`` (1-based) out of a fixed-width line.

    The slice is trimmed of blanks. Text comes back as ``''`` when blank or when the line
    ends before the field; numbers are null when blank or not numeric.
    """
    text = F.trim(F.substring(_col(line), start, length))
    if dtype == "string":
        return text
    return text.try_cast(dtype)


def country_code(station_id: Column | str) -> Column:
    """The FIPS country code: the first two characters of a station identifier."""
    return F.substring(_col(station_id), 1, 2)


def in_country(station_id: Column | str, code: str) -> Column:
    """True for station ids of the country ``code``. For the usual two-letter code it is a
    prefix test, which Parquet scans receive as a pushed ``StringStartsWith`` filter."""
    if len(code) == 2:
        return _col(station_id).startswith(code)
    return country_code(station_id) == F.lit(code)


def parse_obs_date(text: Column | str) -> Column:
    """A ``yyyyMMdd`` text as a date; null for anything that is not a real calendar date of
    eight digits and a year above 0."""
    return F.when(_col(text).rlike("^(?!0000)[0-9]{8}$"), F.try_to_date(_col(text), "yyyyMMdd"))


def observation_year(obs_date: Column | str) -> Column:
    return F.year(_col(obs_date))


def observation_month(obs_date: Column | str) -> Column:
    return F.month(_col(obs_date))


def season(month: Column | str) -> Column:
    """Season number 1-4 of a calendar month 1-12 (see ``SEASON_BY_MONTH``)."""
    table = F.array(*[F.lit(s) for s in SEASON_BY_MONTH])
    return F.try_element_at(table, _col(month).cast("int"))


def from_tenths(value: Column | str) -> Column:
    """Tenths of a unit (degrees Celsius, mm, m/s) to whole units."""
    return _col(value) / F.lit(10.0)


def has_without(elements: Column | str, present: str, absent: str) -> Column:
    """True when an array holds ``present`` and not ``absent``."""
    arr = _col(elements)
    return F.array_contains(arr, present) & ~F.array_contains(arr, absent)


def haversine_km(*, lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Unrounded great-circle distance in km on a sphere of radius 6371 km.

    Arguments are keyword-only so latitude and longitude cannot be swapped. The sine
    term is clamped to 1 against rounding; a null coordinate gives a null distance.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(distance_km: float) -> float:
    """Straight-line distance through the unit sphere for a great-circle distance in km."""
    angle = min(distance_km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def days_in_year(year: Column | str) -> Column:
    """365 or 366, by the Gregorian leap-year rule."""
    y = _col(year)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def round_half_up(c: Column | str, decimals: int) -> Column:
    """Round by plain floating-point arithmetic, floor(x * 10^d + 0.5) / 10^d.

    Unlike rounding the decimal text of a double, this gives the same result in any
    engine that follows IEEE arithmetic, also for values that lie exactly half-way.
    """
    scale = float(10**decimals)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-blank text."""
    return F.coalesce(F.trim(_col(c)), F.lit("")) == ""
