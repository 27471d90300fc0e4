-- The months without a landed file, up to April 2025.
-- uses: catalog.landed_files
WITH covered AS (
    SELECT table_name, try_strptime(
        regexp_extract(object_path, '^landing/[^/]+/(year=\d{4}/month=\d\d)/', 1), 'year=%Y/month=%m'
    ) AS period
    FROM landed_files WHERE year(period) >= 2009
), due AS (
    SELECT table_name, unnest(generate_series(min(period), TIMESTAMP '2025-04-01', INTERVAL 1 MONTH)) AS period
    FROM covered GROUP BY table_name
)
SELECT table_name, year(period) AS year, month(period) AS month FROM (FROM due EXCEPT FROM covered)
