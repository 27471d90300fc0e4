-- The staged trips with believable amounts, and their derived measures.
-- uses: plans.stg_trips
SELECT *,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
       tip_amount / fare_amount AS tip_pct,
       fare_amount / trip_distance AS fare_per_mile
FROM stg_trips
WHERE year(tpep_pickup_datetime) >= 2024
  AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
  AND (tip_amount >= 0 OR isnan(tip_amount))
