-- Runs of missing days between reported days, per station and core element.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, days AS (
    SELECT DISTINCT station_id, element, obs_date FROM daily
    WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND obs_date IS NOT NULL AND value IS NOT NULL
)
SELECT station_id, element, CAST(obs_date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - obs_date - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(obs_date) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS next_date FROM days)
WHERE next_date IS NOT NULL AND next_date - obs_date - 1 >= 1
