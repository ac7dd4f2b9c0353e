WITH daily AS (
    SELECT DISTINCT station_id, left(station_id, 2) AS country_code,
        CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS day
    FROM dense_observations WHERE value IS NOT NULL
), runs AS (
    SELECT station_id, country_code, min(day) AS first_day, max(day) AS last_day FROM daily WHERE day IS NOT NULL GROUP BY ALL
), running AS (
    SELECT station_id, country_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM runs
), counts AS (
    SELECT r.country_code, r.day, count(*) AS running, count(*) FILTER (d.day IS NULL) AS silent
    FROM running r LEFT JOIN daily d ON r.station_id = d.station_id AND r.day = d.day GROUP BY ALL
), best AS (
    SELECT *, max(silent) OVER (PARTITION BY country_code, year(day)) AS most FROM counts
)
SELECT country_code, year(day)::INT AS year, most AS most_silent, min(day) AS first_date, count(*) AS days, arg_min(running, day) AS running
FROM best WHERE silent = most AND most > 0 GROUP BY ALL
