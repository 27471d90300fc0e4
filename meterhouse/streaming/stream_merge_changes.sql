-- The valid trips after the winning change of each.
-- uses: plans.trip_facts
-- uses: lifecycle.counting_changes
WITH winners AS (
    SELECT DISTINCT ON (medallion_id, tpep_pickup_datetime) * FROM counting_changes
    ORDER BY changed_at DESC, change_id DESC
)
SELECT medallion_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       fare_amount, tip_amount, payment_type
FROM (
    FROM trip_facts ANTI JOIN winners USING (medallion_id, tpep_pickup_datetime)
    UNION ALL BY NAME
    FROM winners WHERE change_type = 'upsert'
)
