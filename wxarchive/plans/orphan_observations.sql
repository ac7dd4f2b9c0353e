-- Rows whose station is not in the station list.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
),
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
)
SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time, year FROM daily WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
