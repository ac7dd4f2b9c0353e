-- Rows per station.
SELECT station_id, count(*) AS row_count FROM observations GROUP BY station_id
