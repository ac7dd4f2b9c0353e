-- Last frost of January-June, first frost of July-December and the frost-free days between, per station-year.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
, per_day AS (
    SELECT station_id, year, obs_date, avg(value) AS tmin
    FROM daily WHERE element = 'TMIN' AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year, obs_date
),
agg AS (
    SELECT station_id, year,
           max(obs_date) FILTER (WHERE tmin < 0 AND month(obs_date) <= 6) AS last_spring_frost,
           min(obs_date) FILTER (WHERE tmin < 0 AND month(obs_date) > 6) AS first_autumn_frost
    FROM per_day GROUP BY station_id, year
)
SELECT station_id, year, last_spring_frost, first_autumn_frost,
       CAST(datediff('day', last_spring_frost, first_autumn_frost) - 1 AS INTEGER) AS frost_free_days
FROM agg
