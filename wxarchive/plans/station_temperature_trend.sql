-- Trend of yearly mean TMAX per station, for stations with at least 10 years of data.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, yearly AS (
    SELECT station_id, year, sum(value) / count(*) AS mean_tenths, count(DISTINCT obs_date) AS days
    FROM daily WHERE element = 'TMAX' AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year
)
SELECT station_id, count(*) AS n_years, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       floor(regr_slope(mean_tenths, CAST(year AS DOUBLE)) * 1e6 + 0.5) / 1e6 AS trend_c_per_decade
FROM yearly WHERE days >= 1 GROUP BY station_id HAVING count(*) >= 10
