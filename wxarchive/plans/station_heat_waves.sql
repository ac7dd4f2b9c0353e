-- Runs of 3 or more days with daily TMAX above the station's calendar-month 90th percentile.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, per_day AS (
    SELECT station_id, obs_date, avg(value) AS tmax, month(obs_date) AS m
    FROM daily WHERE element = 'TMAX' AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, obs_date
),
limits AS (SELECT station_id, m, quantile_cont(tmax, 0.9) AS lim FROM per_day GROUP BY station_id, m),
hot AS (
    SELECT p.station_id, p.obs_date, p.tmax,
           p.obs_date - CAST(row_number() OVER (PARTITION BY p.station_id ORDER BY p.obs_date) AS INTEGER) AS run
    FROM per_day p JOIN limits l ON l.station_id = p.station_id AND l.m = p.m
    WHERE p.tmax > l.lim
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS days, max(tmax) AS peak_tmax
FROM hot GROUP BY station_id, run HAVING count(*) >= 3
