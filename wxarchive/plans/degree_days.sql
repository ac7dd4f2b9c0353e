-- Heating and cooling degree days per station-year against 18 degrees C.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, per_day AS (
    SELECT station_id, year, obs_date,
           avg(value) FILTER (WHERE element = 'TMAX') AS tmax, avg(value) FILTER (WHERE element = 'TMIN') AS tmin
    FROM daily WHERE element IN ('TMAX', 'TMIN') AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year, obs_date
),
days AS (SELECT station_id, year, (tmax + tmin) / 2.0 / 10.0 AS t FROM per_day WHERE tmax IS NOT NULL AND tmin IS NOT NULL)
SELECT station_id, year, count(*) AS days,
       floor(sum(greatest(18.0 - t, 0.0)) * 1e4 + 0.5) / 1e4 AS heating_degree_days, floor(sum(greatest(t - 18.0, 0.0)) * 1e4 + 0.5) / 1e4 AS cooling_degree_days
FROM days GROUP BY station_id, year
