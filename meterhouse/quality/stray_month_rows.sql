-- The pickup months in each delivery.
SELECT *, row_count / sum(row_count) OVER (PARTITION BY load_month) AS share,
       date_diff('month', pickup_month, (load_month || '-01')::DATE) AS months_late
FROM (
    SELECT load_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS row_count
    FROM taxi_trips GROUP BY ALL
)
