-- The preferred fact row of each cab and pickup.
-- uses: plans.trip_facts
SELECT medallion_id || '@' || tpep_pickup_datetime AS trip_key, medallion_id, tpep_pickup_datetime,
       tpep_dropoff_datetime, load_month, trip_distance, fare_amount, tip_amount,
       count(*) OVER (PARTITION BY medallion_id, tpep_pickup_datetime) AS copies
FROM trip_facts WHERE medallion_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY medallion_id, tpep_pickup_datetime
    ORDER BY load_month DESC, fare_amount DESC, tip_amount DESC, trip_distance DESC, tpep_dropoff_datetime DESC
) = 1
