-- State and province list: code and name.
WITH states AS (
    SELECT trim(substr(line, 1, 2)) AS state_code, trim(substr(line, 4, 47)) AS state_name FROM state_lines
)
SELECT * FROM states
