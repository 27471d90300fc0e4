-- The ten busiest routes of each hour.
-- uses: plans.trip_facts
SELECT pickup_hour,
       row_number() OVER (PARTITION BY pickup_hour ORDER BY count(*) DESC, pu_location_id, do_location_id)
           AS route_rank,
       pu_location_id, do_location_id, count(*) AS trip_count, sum(fare_amount) AS total_revenue,
       avg(trip_duration_minutes) AS avg_duration_minutes, avg(fare_per_mile) AS avg_fare_per_mile
FROM trip_facts WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pickup_hour, pu_location_id, do_location_id
QUALIFY route_rank <= 10
