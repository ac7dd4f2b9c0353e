-- Fixed-width inventory cut into typed fields.
WITH inventory AS (
    SELECT trim(substr(line, 1, 11)) AS station_id,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           trim(substr(line, 32, 4)) AS element,
           TRY_CAST(trim(substr(line, 37, 4)) AS INTEGER) AS first_year,
           TRY_CAST(trim(substr(line, 42, 4)) AS INTEGER) AS last_year
    FROM inventory_lines
)
SELECT * FROM inventory
