-- What the raw table holds of each delivery.
SELECT load_month, 'yellow_taxi/year=' || replace(load_month, '-', '/month=') AS landing_folder, count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       sum(fare_amount) AS fare_total, 0::BIGINT AS rerun_rows_added
FROM taxi_trips GROUP BY load_month
