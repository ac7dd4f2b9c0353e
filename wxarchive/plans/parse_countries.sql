-- Country list: code and name.
WITH countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, trim(substr(line, 4, 47)) AS country_name FROM country_lines
)
SELECT * FROM countries
