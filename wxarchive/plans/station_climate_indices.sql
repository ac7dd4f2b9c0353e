-- Yearly climate indices per station: frost, icing, summer days, tropical nights, extremes and precipitation counts.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, per_day AS (
    SELECT station_id, year, obs_date,
           avg(value) FILTER (WHERE element = 'TMAX') AS tmax,
           avg(value) FILTER (WHERE element = 'TMIN') AS tmin,
           avg(value) FILTER (WHERE element = 'PRCP') AS prcp
    FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year, obs_date
),
agg AS (
    SELECT station_id, year,
           count(*) FILTER (WHERE tmin < 0) AS frost_days,
           count(*) FILTER (WHERE tmax < 0) AS icing_days,
           count(*) FILTER (WHERE tmax > 250) AS summer_days,
           count(*) FILTER (WHERE tmin > 200) AS tropical_nights,
           max(tmax) / 10 AS txx_c,
           min(tmin) / 10 AS tnn_c,
           max(prcp) / 10 AS rx1day_mm,
           count(*) FILTER (WHERE prcp >= 100) AS r10mm_days,
           count(*) FILTER (WHERE prcp >= 10) AS wet_days,
           sum(prcp) FILTER (WHERE prcp >= 10) AS wet_total
    FROM per_day GROUP BY station_id, year
)
SELECT station_id, year, frost_days, icing_days, summer_days, tropical_nights, txx_c, tnn_c, rx1day_mm, r10mm_days, wet_days,
       CASE WHEN wet_days > 0 THEN floor(wet_total / wet_days / 10 * 1e4 + 0.5) / 1e4 END AS sdii_mm
FROM agg
