-- The keyed fact table after the latest upsert of each trip.
-- uses: plans.trip_facts
-- uses: lifecycle.counting_changes
WITH winners AS (
    SELECT DISTINCT ON (medallion_id, tpep_pickup_datetime) * FROM counting_changes
    WHERE change_type = 'upsert' ORDER BY changed_at DESC, change_id DESC
)
SELECT medallion_id, tpep_pickup_datetime, tpep_dropoff_datetime, tpep_pickup_datetime::DATE AS pickup_date,
       hour(tpep_pickup_datetime) AS pickup_hour, passenger_count, trip_distance, fare_amount, tip_amount,
       tip_amount / fare_amount AS tip_pct,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
       fare_amount / trip_distance AS fare_per_mile, payment_type
FROM (FROM trip_facts ANTI JOIN winners USING (medallion_id, tpep_pickup_datetime) UNION ALL BY NAME FROM winners)
