"""Column expressions: fixed-width fields, dates, seasons, units and distances."""

from wxarchive.functions.columns import (
    chord_for_km,
    country_code,
    days_in_year,
    fixed_field,
    from_tenths,
    has_without,
    haversine_km,
    in_country,
    is_blank,
    observation_month,
    observation_year,
    parse_obs_date,
    round_half_up,
    season,
    unit_vector,
)

__all__ = [
    "chord_for_km",
    "country_code",
    "days_in_year",
    "fixed_field",
    "from_tenths",
    "has_without",
    "haversine_km",
    "in_country",
    "is_blank",
    "observation_month",
    "observation_year",
    "parse_obs_date",
    "round_half_up",
    "season",
    "unit_vector",
]
