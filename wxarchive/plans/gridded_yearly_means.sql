-- Yearly mean TMAX on a 5 x 5 degree grid, each station weighted equally within its cell.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
)
,
stations AS (
    SELECT trim(substr(line, 1, 11)) AS station_id,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE) AS elevation,
           trim(substr(line, 39, 2)) AS state_code,
           trim(substr(line, 42, 30)) AS station_name,
           trim(substr(line, 73, 3)) AS gsn_flag,
           trim(substr(line, 77, 3)) AS hcn_crn_flag,
           trim(substr(line, 81, 5)) AS wmo_id
    FROM station_lines
),
station_year AS (
    SELECT station_id, year, avg(value) AS station_mean
    FROM daily WHERE element = 'TMAX' AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY station_id, year
),
cells AS (
    SELECT DISTINCT ON (station_id) station_id, floor(latitude / 5.0) * 5.0 AS cell_lat, floor(east / 5.0) * 5.0 AS cell_lon
    FROM (SELECT *, CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS east FROM stations)
    WHERE latitude IS NOT NULL AND east IS NOT NULL
    ORDER BY station_id, latitude, east
)
SELECT c.cell_lat, c.cell_lon, s.year, count(*) AS stations, floor(avg(s.station_mean) / 10 * 1e6 + 0.5) / 1e6 AS mean_c
FROM station_year s JOIN cells c ON c.station_id = s.station_id
GROUP BY c.cell_lat, c.cell_lon, s.year
