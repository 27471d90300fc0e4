-- The reloaded raw table by delivery and pickup month.
-- uses: lifecycle.reloaded_trips
SELECT load_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS row_count,
       sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total
FROM reloaded_trips GROUP BY ALL
