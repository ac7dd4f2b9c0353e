WITH daily AS (
    SELECT station_id, element, value,
        CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_date
    FROM dense_observations WHERE value IS NOT NULL
), v AS (
    SELECT station_id, element, obs_date, avg(value) AS value FROM daily
    WHERE obs_date IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY ALL
), a AS (
    SELECT station_id, element, obs_date, value - avg(value) OVER (PARTITION BY station_id, element, month(obs_date)) AS anomaly FROM v
)
SELECT element, x.station_id AS id1, y.station_id AS id2, count(*) AS shared_days, corr(x.anomaly, y.anomaly) AS correlation
FROM a x JOIN a y USING (element, obs_date)
WHERE x.station_id < y.station_id
GROUP BY ALL
HAVING count(*) >= 365 AND stddev_pop(x.anomaly) > 1e-9 AND stddev_pop(y.anomaly) > 1e-9 AND corr(x.anomaly, y.anomaly) >= 0.7
