-- Snow cover and snowfall per station and July-June snow season.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id,
       CAST(CASE WHEN month(obs_date) >= 7 THEN year(obs_date) ELSE year(obs_date) - 1 END AS INTEGER) AS season_start_year,
       min(obs_date) FILTER (WHERE element = 'SNWD' AND value > 0) AS first_snow_cover,
       max(obs_date) FILTER (WHERE element = 'SNWD' AND value > 0) AS last_snow_cover,
       count(DISTINCT obs_date) FILTER (WHERE element = 'SNWD' AND value > 0) AS snow_cover_days,
       sum(value) FILTER (WHERE element = 'SNOW') AS total_snowfall
FROM daily WHERE element IN ('SNOW', 'SNWD') AND obs_date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
