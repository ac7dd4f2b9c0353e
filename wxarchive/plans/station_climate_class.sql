WITH daily AS (
    SELECT station_id, element, value,
        CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_date
    FROM dense_observations WHERE value IS NOT NULL
), means AS (
    SELECT station_id, month(obs_date) AS month, avg(value) FILTER (element = 'TMAX') AS tmax, avg(value) FILTER (element = 'TMIN') AS tmin,
        avg(value) FILTER (element = 'PRCP') AS prcp FROM daily WHERE obs_date IS NOT NULL GROUP BY ALL
), monthly AS (
    SELECT station_id, month, (tmax + tmin) / 20 AS t, prcp / 10 * [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month] AS p
    FROM means WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND prcp IS NOT NULL
), halves AS (
    SELECT *, (month BETWEEN 4 AND 9) = (sum(t) FILTER (month BETWEEN 4 AND 9) OVER w >= sum(t) FILTER (month NOT BETWEEN 4 AND 9) OVER w) AS summer
    FROM monthly WINDOW w AS (PARTITION BY station_id)
), s AS (
    SELECT station_id, avg(t) AS mean, min(t) AS coldest, max(t) AS warmest, count(*) FILTER (t > 10) AS mild, sum(p) AS total, min(p) AS driest,
        sum(p) FILTER (summer) AS ps, sum(p) FILTER (NOT summer) AS pw, min(p) FILTER (summer) AS ds, min(p) FILTER (NOT summer) AS dw,
        max(p) FILTER (summer) AS ws, max(p) FILTER (NOT summer) AS ww
    FROM halves GROUP BY station_id HAVING count(*) = 12
), l AS (
    SELECT *, 2 * mean + CASE WHEN pw >= 0.7 * total THEN 0 WHEN ps >= 0.7 * total THEN 28 ELSE 14 END AS dry FROM s
)
SELECT station_id, mean AS mean_temp_c, total AS total_prcp_mm, CASE
    WHEN warmest <= 0 THEN 'EF' WHEN warmest < 10 THEN 'ET'
    WHEN total < 10 * dry THEN concat('B', CASE WHEN total < 5 * dry THEN 'W' ELSE 'S' END, CASE WHEN mean >= 18 THEN 'h' ELSE 'k' END)
    WHEN coldest >= 18 THEN CASE WHEN driest >= 60 THEN 'Af' WHEN driest >= 100 - total / 25 THEN 'Am' ELSE 'Aw' END
    ELSE concat(CASE WHEN coldest > 0 THEN 'C' ELSE 'D' END,
        CASE WHEN ds < 40 AND ds < ww / 3 THEN 's' WHEN dw < ws / 10 THEN 'w' ELSE 'f' END,
        CASE WHEN warmest >= 22 THEN 'a' WHEN mild >= 4 THEN 'b' WHEN coldest < -38 THEN 'd' ELSE 'c' END)
    END AS climate
FROM l
