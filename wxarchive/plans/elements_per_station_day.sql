-- Sorted set of TMAX/TMIN reported per station-day.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id, obs_date, list_sort(list_distinct(list(element))) AS elements
FROM daily WHERE obs_date IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY station_id, obs_date
