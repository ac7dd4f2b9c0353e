-- Rows in 1996-1998, and all rows.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT 1996 AS first_year, 1998 AS last_year, CAST(count(*) AS BIGINT) AS row_count FROM daily WHERE year BETWEEN 1996 AND 1998
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM daily
