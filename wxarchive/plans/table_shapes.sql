-- Row and column count of each stored table.
SELECT 'observations' AS "table", CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM observations
UNION ALL SELECT 'station_lines', count(*), 1 FROM station_lines
UNION ALL SELECT 'inventory_lines', count(*), 1 FROM inventory_lines
UNION ALL SELECT 'country_lines', count(*), 1 FROM country_lines
UNION ALL SELECT 'state_lines', count(*), 1 FROM state_lines
UNION ALL SELECT 'country_iso', count(*), 2 FROM country_iso
