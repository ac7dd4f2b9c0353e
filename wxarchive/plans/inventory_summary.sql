-- Per-station inventory summary.
WITH inventory AS (
    SELECT trim(substr(line, 1, 11)) AS station_id,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           trim(substr(line, 32, 4)) AS element,
           TRY_CAST(trim(substr(line, 37, 4)) AS INTEGER) AS first_year,
           TRY_CAST(trim(substr(line, 42, 4)) AS INTEGER) AS last_year
    FROM inventory_lines
),
inv_pairs AS (
    SELECT station_id, element, min(first_year) AS first_year, max(last_year) AS last_year
    FROM inventory GROUP BY station_id, element
),
inv_sum AS (
    SELECT station_id,
           CAST(count(*) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS BIGINT) AS core_count,
           CAST(count(*) AS BIGINT) AS distinct_count,
           CAST(count(*) - count(*) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS BIGINT) AS other_count,
           CAST(min(first_year) AS INTEGER) AS first_year,
           CAST(max(last_year) AS INTEGER) AS last_year
    FROM inv_pairs GROUP BY station_id
)
SELECT * FROM inv_sum
