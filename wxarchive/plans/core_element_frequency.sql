-- Rows per core element.
SELECT element, count(*) AS observation_count FROM observations WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY element
