WITH daily AS (
    SELECT station_id, element, value,
        CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date NOT LIKE '0000%' THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_date
    FROM dense_observations WHERE value IS NOT NULL
), v AS (
    SELECT station_id, element, obs_date, avg(value) AS value FROM daily
    WHERE obs_date IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY ALL
), position AS (
    SELECT station_id, min({'latitude': latitude, 'longitude': longitude}) AS place FROM (
        SELECT trim(substr(line, 1, 11)) AS station_id, try_cast(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
            try_cast(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude FROM station_lines)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id
), monthly AS (
    SELECT x.station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month, avg((x.value + n.value) / 20) AS t
    FROM v x JOIN v n USING (station_id, obs_date) WHERE x.element = 'TMAX' AND n.element = 'TMIN'
    GROUP BY ALL HAVING count(*) >= 20
), base AS (
    SELECT station_id, month, avg(t) AS normal FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL HAVING count(*) >= 15
), cells AS (
    SELECT least(floor(place.latitude / 5), 17) AS lat_row, floor(CASE WHEN place.longitude = 180 THEN -180 ELSE place.longitude END / 5) AS lon_column,
        year, month, avg(t - normal) AS anomaly, count(*) AS stations
    FROM monthly JOIN base USING (station_id, month) JOIN position USING (station_id) GROUP BY ALL
)
SELECT region, year, month, sum(anomaly * cos(radians(lat_row * 5 + 2.5))) / sum(cos(radians(lat_row * 5 + 2.5))) AS anomaly_c,
    count(*) AS cells, sum(stations)::BIGINT AS stations
FROM cells JOIN (VALUES ('global'), ('north'), ('south')) r(region)
    ON region = 'global' OR region = CASE WHEN lat_row >= 0 THEN 'north' ELSE 'south' END
GROUP BY region, year, month
