-- Trips and revenue per version of the pickup zone.
-- uses: plans.trip_facts
-- uses: plans.zone_history
SELECT pu_location_id, valid_from, borough, zone_name, count(*) AS trip_count, sum(fare_amount) AS total_revenue
FROM trip_facts
LEFT JOIN zone_history ON location_id = pu_location_id AND valid_from <= tpep_pickup_datetime
                      AND tpep_pickup_datetime < coalesce(valid_to, 'infinity')
GROUP BY ALL
