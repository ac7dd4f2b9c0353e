-- Monthly means of TMAX and TMIN against each station's long-term mean for the calendar month.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, monthly AS (
    SELECT station_id, element, year, CAST(month(obs_date) AS INTEGER) AS month, sum(value) AS s, count(*) AS n_values
    FROM daily WHERE element IN ('TMAX', 'TMIN') AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, element, year, month(obs_date)
)
SELECT station_id, element, year, month, s / n_values AS monthly_mean,
       sum(s) OVER (PARTITION BY station_id, element, month) / sum(n_values) OVER (PARTITION BY station_id, element, month) AS climatology_mean,
       n_values,
       s / n_values - sum(s) OVER (PARTITION BY station_id, element, month) / sum(n_values) OVER (PARTITION BY station_id, element, month) AS anomaly
FROM monthly
