-- Hottest TMAX and coldest TMIN per country and year with station and date.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT country_code, year,
       max(value) FILTER (WHERE element = 'TMAX') AS max_tmax,
       arg_min(station_id, (-value, station_id, obs_date)) FILTER (WHERE element = 'TMAX') AS max_tmax_station,
       arg_min(obs_date, (-value, station_id, obs_date)) FILTER (WHERE element = 'TMAX') AS max_tmax_date,
       min(value) FILTER (WHERE element = 'TMIN') AS min_tmin,
       arg_min(station_id, (value, station_id, obs_date)) FILTER (WHERE element = 'TMIN') AS min_tmin_station,
       arg_min(obs_date, (value, station_id, obs_date)) FILTER (WHERE element = 'TMIN') AS min_tmin_date
FROM (SELECT *, substr(station_id, 1, 2) AS country_code FROM daily
      WHERE value IS NOT NULL AND obs_date IS NOT NULL AND element IN ('TMAX', 'TMIN'))
GROUP BY country_code, year
