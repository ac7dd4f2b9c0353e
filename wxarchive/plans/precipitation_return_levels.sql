-- Yearly maxima of daily precipitation per station and their 2-, 5- and 10-year return levels.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, per_day AS (
    SELECT station_id, year, obs_date, avg(value) AS day_prcp
    FROM daily WHERE element = 'PRCP' AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year, obs_date
),
yearly AS (SELECT station_id, year, max(day_prcp) AS year_max FROM per_day GROUP BY station_id, year)
SELECT station_id, count(*) AS n_years, max(year_max) AS max_daily_prcp,
       quantile_cont(year_max, 0.5) AS rl_2y, quantile_cont(year_max, 0.8) AS rl_5y, quantile_cont(year_max, 0.9) AS rl_10y
FROM yearly GROUP BY station_id HAVING count(*) >= 10
