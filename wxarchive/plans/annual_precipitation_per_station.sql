-- Yearly PRCP total and reporting days per station.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id, year, CAST(sum(value) AS DOUBLE) AS total_prcp, CAST(count(DISTINCT obs_date) FILTER (WHERE value IS NOT NULL) AS BIGINT) AS days_reported
FROM daily WHERE element = 'PRCP' AND year IS NOT NULL GROUP BY station_id, year
