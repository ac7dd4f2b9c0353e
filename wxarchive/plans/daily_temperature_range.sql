-- Daily temperature range per station-day.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id, obs_date, tmax, tmin, tmax - tmin AS range_tenths FROM (
    SELECT station_id, obs_date, avg(value) FILTER (WHERE element = 'TMAX') AS tmax, avg(value) FILTER (WHERE element = 'TMIN') AS tmin
    FROM daily WHERE obs_date IS NOT NULL AND value IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY station_id, obs_date
) WHERE tmax IS NOT NULL AND tmin IS NOT NULL
