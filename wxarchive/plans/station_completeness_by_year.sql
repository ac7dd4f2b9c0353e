-- Share of calendar days reported per station, core element and year.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
SELECT station_id, element, year, days_reported, days_in_year, days_reported / days_in_year AS completeness FROM (
    SELECT station_id, element, year, CAST(count(DISTINCT obs_date) AS BIGINT) AS days_reported,
           CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS days_in_year
    FROM daily WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND obs_date IS NOT NULL AND value IS NOT NULL GROUP BY station_id, element, year
)
