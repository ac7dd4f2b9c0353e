-- Fixed-width station list cut into typed fields.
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
)
SELECT * FROM stations
