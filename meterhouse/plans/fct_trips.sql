-- The trip fact table.
-- uses: plans.trip_facts
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date, pickup_hour, passenger_count, trip_distance,
       fare_amount, tip_amount, tip_pct, trip_duration_minutes, fare_per_mile, payment_type
FROM trip_facts
