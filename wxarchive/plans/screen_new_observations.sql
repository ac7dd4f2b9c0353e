WITH daily AS (
    SELECT station_id, element, value,
        CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_date
    FROM dense_observations WHERE value IS NOT NULL
), v AS (
    SELECT station_id, element, obs_date, avg(value) AS value FROM daily
    WHERE obs_date IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY ALL
), crossed AS (
    SELECT x.station_id, x.obs_date FROM v x JOIN v n USING (station_id, obs_date)
    WHERE x.element = 'TMAX' AND n.element = 'TMIN' AND x.value < n.value
), changes AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS changed FROM v
), runs AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS run FROM changes
), normal AS (
    SELECT station_id, element, month(obs_date) AS month, avg(value) AS mean, stddev_samp(value) AS sd FROM v GROUP BY ALL
), doubled AS (
    SELECT a.station_id, a.element, date_trunc('month', a.obs_date) AS month
    FROM v a JOIN v b ON a.station_id = b.station_id AND a.element = b.element AND day(a.obs_date) = day(b.obs_date)
        AND date_trunc('month', a.obs_date) <> date_trunc('month', b.obs_date)
    GROUP BY a.station_id, a.element, date_trunc('month', a.obs_date), date_trunc('month', b.obs_date)
    HAVING count(*) >= 20 AND bool_and(a.value = b.value)
)
SELECT station_id, obs_date, element, 'I' AS failed_check, value FROM v SEMI JOIN crossed USING (station_id, obs_date)
UNION ALL
SELECT station_id, obs_date, element, 'K', value FROM runs QUALIFY count(*) OVER (PARTITION BY station_id, element, run) >= 20
UNION ALL
SELECT station_id, obs_date, element, 'O', value FROM v JOIN normal USING (station_id, element)
WHERE month = month(obs_date) AND abs(value - mean) > 6 * sd
UNION ALL
SELECT v.station_id, obs_date, v.element, 'D', value FROM v
SEMI JOIN doubled d ON d.station_id = v.station_id AND d.element = v.element AND d.month = date_trunc('month', obs_date)
