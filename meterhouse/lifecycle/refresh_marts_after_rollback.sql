-- Both layers built from the reloaded trips, and from the original deliveries without the last.
-- uses: lifecycle.reloaded_trips
WITH latest AS (SELECT max(load_month) AS load_month FROM taxi_trips HAVING count(*) > 0),
raw AS (
    SELECT *, false AS is_after FROM reloaded_trips
    UNION ALL
    SELECT *, true FROM taxi_trips WHERE load_month NOT IN (FROM latest)
),
staging AS (
    SELECT * FROM raw
    WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND tpep_dropoff_datetime
      AND year(tpep_pickup_datetime) = year(tpep_dropoff_datetime)
),
layers AS (
    SELECT 'staging' AS layer, * FROM staging
    UNION ALL
    SELECT 'fact', * FROM staging
    WHERE year(tpep_pickup_datetime) >= 2024
      AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
      AND (tip_amount >= 0 OR isnan(tip_amount))
)
SELECT layer, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       round(sum(fare_amount) FILTER (is_after), 2) AS fare_total,
       bool_or(load_month IN (FROM latest UNION SELECT load_month FROM reissued_trips)) AS affected
FROM layers GROUP BY ALL
