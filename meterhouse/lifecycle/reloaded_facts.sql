-- The fact trips once the reissued deliveries have replaced their originals.
-- uses: lifecycle.reloaded_trips
SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month FROM reloaded_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2024-01-01' AND tpep_dropoff_datetime
  AND date_diff('year', tpep_pickup_datetime, tpep_dropoff_datetime) = 0
  AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
  AND (tip_amount >= 0 OR isnan(tip_amount))
