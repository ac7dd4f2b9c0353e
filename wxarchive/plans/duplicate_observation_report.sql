-- Per delivery file: rows, distinct whole rows, keys with several rows and keys whose rows differ.
WITH per_row AS (
    SELECT file_year, station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time,
           count(*) AS copies
    FROM observations GROUP BY ALL
),
per_key AS (
    SELECT file_year, station_id, obs_date, element, sum(copies) AS n_rows, count(*) AS variants
    FROM per_row GROUP BY file_year, station_id, obs_date, element
)
SELECT file_year, CAST(sum(n_rows) AS BIGINT) AS row_count, CAST(sum(variants) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n_rows >= 2) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE variants >= 2) AS BIGINT) AS conflicting_keys
FROM per_key GROUP BY file_year
