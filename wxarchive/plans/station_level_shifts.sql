WITH daily AS (
    SELECT station_id, element, value,
        CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_date
    FROM dense_observations WHERE value IS NOT NULL
), yearly AS (
    SELECT station_id, element, year(obs_date)::INT AS year, avg(value) AS year_mean FROM daily WHERE obs_date IS NOT NULL GROUP BY ALL
)
SELECT a.station_id, a.element, a.year, s.side, a.year_mean, avg(b.year_mean) AS side_mean, stddev_samp(b.year_mean) AS side_sd
FROM yearly a CROSS JOIN (VALUES ('before', -5, -1), ('after', 1, 5)) s(side, lo, hi)
JOIN yearly b ON b.station_id = a.station_id AND b.element = a.element AND b.year BETWEEN a.year + s.lo AND a.year + s.hi
GROUP BY a.station_id, a.element, a.year, s.side, a.year_mean
HAVING count(*) = 5 AND abs(a.year_mean - avg(b.year_mean)) > 2 * stddev_samp(b.year_mean)
