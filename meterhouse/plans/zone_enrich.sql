-- The fact trips with the names of both their zones.
-- uses: plans.trip_facts
SELECT medallion_id, tpep_pickup_datetime, pu_location_id, do_location_id, fare_amount, tip_amount,
       pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone
FROM trip_facts
LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pu_location_id
LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = do_location_id
