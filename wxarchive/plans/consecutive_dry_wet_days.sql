-- Longest runs of consecutive reported dry (< 1 mm) and wet days per station-year.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, per_day AS (
    SELECT station_id, year, obs_date, avg(value) >= 10 AS wet
    FROM daily WHERE element = 'PRCP' AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year, obs_date
),
runs AS (
    SELECT station_id, year, wet,
           obs_date - CAST(row_number() OVER (PARTITION BY station_id, year, wet ORDER BY obs_date) AS INTEGER) AS run
    FROM per_day
),
lengths AS (SELECT station_id, year, wet, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT station_id, year,
       CAST(coalesce(max(n) FILTER (WHERE NOT wet), 0) AS BIGINT) AS max_dry_run,
       CAST(coalesce(max(n) FILTER (WHERE wet), 0) AS BIGINT) AS max_wet_run
FROM lengths GROUP BY station_id, year
