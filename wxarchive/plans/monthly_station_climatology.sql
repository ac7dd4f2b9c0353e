-- Mean value per station, element and calendar month.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id, element, CAST(month(obs_date) AS INTEGER) AS month, avg(value) AS mean_value, count(*) AS n_values
FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND obs_date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
