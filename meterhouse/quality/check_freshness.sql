-- The size and the newest trip of each delivery.
WITH deliveries AS (
    SELECT load_month, as_of, count(*) AS row_count, count(*) FILTER (tpep_pickup_datetime > as_of) AS future_rows,
           max(tpep_pickup_datetime) FILTER (tpep_pickup_datetime <= as_of) AS newest_pickup
    FROM (SELECT *, (load_month || '-01')::TIMESTAMP + INTERVAL 1 MONTH AS as_of FROM taxi_trips)
    GROUP BY ALL
)
SELECT load_month, as_of, row_count, row_count - lag(row_count) OVER (ORDER BY load_month) AS row_change,
       future_rows, newest_pickup, (epoch_us(as_of) - epoch_us(newest_pickup)) // 1000000 AS age_seconds,
       coalesce(age_seconds <= 86400, false) AS is_fresh
FROM deliveries
