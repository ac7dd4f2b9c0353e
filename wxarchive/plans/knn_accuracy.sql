-- Accuracy of the brute-force predictions.
WITH daily AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
           element, value, measurement_flag, quality_flag, source_flag, obs_time,
           CAST(year(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
           file_year
    FROM observations
),
stations AS (
    SELECT trim(substr(line, 1, 11)) AS station_id,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE) AS elevation,
           trim(substr(line, 39, 2)) AS state_code,
           trim(substr(line, 42, 30)) AS station_name,
           trim(substr(line, 73, 3)) AS gsn_flag,
           trim(substr(line, 77, 3)) AS hcn_crn_flag,
           trim(substr(line, 81, 5)) AS wmo_id
    FROM station_lines
),
inventory AS (
    SELECT trim(substr(line, 1, 11)) AS station_id,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           trim(substr(line, 32, 4)) AS element,
           TRY_CAST(trim(substr(line, 37, 4)) AS INTEGER) AS first_year,
           TRY_CAST(trim(substr(line, 42, 4)) AS INTEGER) AS last_year
    FROM inventory_lines
),
countries AS (
    SELECT trim(substr(line, 1, 2)) AS country_code, trim(substr(line, 4, 47)) AS country_name FROM country_lines
),
states AS (
    SELECT trim(substr(line, 1, 2)) AS state_code, trim(substr(line, 4, 47)) AS state_name FROM state_lines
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
),
st AS (
    SELECT s.station_id, s.state_code, substr(s.station_id, 1, 2) AS country_code, s.latitude, s.longitude,
           s.elevation, s.station_name, s.gsn_flag, s.hcn_crn_flag, s.wmo_id, c.country_name, t.state_name,
           i.core_count, i.distinct_count, i.other_count, i.first_year, i.last_year
    FROM stations s
    LEFT JOIN countries c ON c.country_code = substr(s.station_id, 1, 2) AND c.country_code <> ''
    LEFT JOIN states t ON t.state_code = s.state_code AND t.state_code <> ''
    LEFT JOIN inv_sum i ON i.station_id = s.station_id
),
st_once AS (SELECT DISTINCT * FROM st),
us AS (
    SELECT d.station_id, d.obs_date, d.element, d.value, d.year, s.country_name, s.country_code
    FROM daily d JOIN (SELECT DISTINCT station_id, country_name, country_code FROM st_once WHERE contains(country_name, 'United States')) s
      ON s.station_id = d.station_id
    WHERE d.element IN ('AWND', 'AWDR')
),
features AS (
    SELECT station_id, obs_date, value, CAST(month(obs_date) AS INTEGER) AS month,
           CAST(CASE WHEN month(obs_date) IN (3, 4, 5) THEN 1 WHEN month(obs_date) IN (6, 7, 8) THEN 2
                     WHEN month(obs_date) IN (9, 10, 11) THEN 3 ELSE 4 END AS INTEGER) AS season
    FROM us WHERE element = 'AWND' AND obs_date IS NOT NULL
),
split AS (
    SELECT station_id, obs_date, value, season,
           CASE WHEN rn <= 300 THEN 'train' ELSE 'test' END AS split, CAST(rn AS INTEGER) AS sample_rank
    FROM (SELECT *, row_number() OVER (ORDER BY md5('1|' || station_id || '|' || strftime(obs_date, '%Y-%m-%d')), value ASC NULLS FIRST) AS rn FROM features)
    WHERE rn <= 500
),
knn_train AS (SELECT value, season FROM split WHERE split = 'train' AND value IS NOT NULL),
knn_test AS (SELECT sample_rank, value, season FROM split WHERE split = 'test' AND value IS NOT NULL),
ks AS (SELECT unnest([1, 3]) AS k),
dists AS (
    SELECT t.sample_rank, ks.k, t.value, t.season AS actual, r.season AS label, abs(r.value - t.value) AS dist,
           row_number() OVER (PARTITION BY t.sample_rank, ks.k ORDER BY abs(r.value - t.value)) AS pos
    FROM knn_test t CROSS JOIN ks CROSS JOIN knn_train r
),
kth AS (SELECT sample_rank, k, max(dist) FILTER (WHERE pos <= k) AS kd FROM dists GROUP BY sample_rank, k),
votes AS (
    SELECT d.sample_rank, d.k, d.value, d.actual, d.label, count(*) AS n
    FROM dists d JOIN kth USING (sample_rank, k) WHERE d.dist <= kth.kd
    GROUP BY d.sample_rank, d.k, d.value, d.actual, d.label
),
predictions AS (
    SELECT CAST(sample_rank AS INTEGER) AS sample_rank, CAST(k AS INTEGER) AS k, value, CAST(actual AS INTEGER) AS actual,
           CAST(arg_max(label, n * 10 - label) AS INTEGER) AS predicted
    FROM votes GROUP BY sample_rank, k, value, actual
)
SELECT k, count(*) AS test_rows, CAST(count(*) FILTER (WHERE predicted = actual) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy
FROM predictions GROUP BY k
