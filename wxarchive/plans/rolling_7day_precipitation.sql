-- PRCP over the 7 days ending on each reported day.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id, obs_date, sum(day_total) OVER (PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS prcp_7day
FROM (SELECT station_id, obs_date, sum(value) AS day_total FROM daily
      WHERE element = 'PRCP' AND obs_date IS NOT NULL AND value IS NOT NULL GROUP BY station_id, obs_date)
