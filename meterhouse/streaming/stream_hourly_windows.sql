-- Trips, revenue and tips per clock hour and pickup borough.
-- uses: plans.trip_facts
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, borough, count(*) AS trip_count,
       sum(fare_amount) AS total_revenue, sum(tip_amount) AS total_tips
FROM trip_facts LEFT JOIN taxi_zones ON location_id = pu_location_id GROUP BY ALL
