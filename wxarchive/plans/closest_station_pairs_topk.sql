-- Brute-force 100 closest pairs worldwide.
WITH stations AS (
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
wpts AS (SELECT DISTINCT station_id, latitude, longitude FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT id1, latitude1, longitude1, id2, latitude2, longitude2, round(d, 2) AS distance_km, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY d, id1, id2) AS rk FROM (
        SELECT a.station_id AS id1, a.latitude AS latitude1, a.longitude AS longitude1, b.station_id AS id2,
               b.latitude AS latitude2, b.longitude AS longitude2,
               2 * 6371 * asin(sqrt(CASE WHEN pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) > 1 THEN 1 ELSE pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) END)) AS d
        FROM wpts a JOIN wpts b ON a.station_id < b.station_id))
WHERE rk <= 100
