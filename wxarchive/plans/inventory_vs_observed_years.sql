-- Catalogued against observed year spans.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
),
inventory AS (
    SELECT trim(substr(line, 1, 11)) AS station_id,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           trim(substr(line, 32, 4)) AS element,
           TRY_CAST(trim(substr(line, 37, 4)) AS INTEGER) AS first_year,
           TRY_CAST(trim(substr(line, 42, 4)) AS INTEGER) AS last_year
    FROM inventory_lines
)
SELECT coalesce(i.station_id, o.station_id) AS station_id, coalesce(i.element, o.element) AS element,
       i.inv_first_year, i.inv_last_year, o.obs_first_year, o.obs_last_year
FROM (SELECT station_id, element, CAST(min(first_year) AS INTEGER) AS inv_first_year, CAST(max(last_year) AS INTEGER) AS inv_last_year
      FROM inventory GROUP BY station_id, element) i
FULL OUTER JOIN (SELECT station_id, element, CAST(min(year) AS INTEGER) AS obs_first_year, CAST(max(year) AS INTEGER) AS obs_last_year
      FROM daily GROUP BY station_id, element) o
ON i.station_id = o.station_id AND i.element = o.element
