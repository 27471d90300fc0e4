-- The three busiest hours of each pickup zone.
-- uses: plans.trip_facts
SELECT pu_location_id, row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, pickup_hour) AS peak_rank,
       zone_name, pickup_hour, count(*) AS trip_count, sum(fare_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS zone_share
FROM trip_facts LEFT JOIN taxi_zones ON location_id = pu_location_id
WHERE pu_location_id IS NOT NULL GROUP BY pu_location_id, zone_name, pickup_hour
QUALIFY peak_rank <= 3
