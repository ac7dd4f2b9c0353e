-- Rows delivered per yearly file.
SELECT file_year, count(*) AS row_count FROM observations GROUP BY file_year
