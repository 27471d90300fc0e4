-- Ranges and impossible values of the staged trips.
-- uses: plans.stg_trips
SELECT count(*) AS row_count, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       min(trip_distance) AS min_dist, max(trip_distance) AS max_dist,
       min(tip_amount) AS min_tip, max(tip_amount) AS max_tip,
       if(row_count > 0, count(*) FILTER (fare_amount <= 0), NULL) AS zero_or_neg_fare_count,
       if(row_count > 0, count(*) FILTER (trip_distance <= 0), NULL) AS zero_dist_count,
       if(row_count > 0, count(*) FILTER (tip_amount < 0), NULL) AS neg_tip_count,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       count(*) FILTER (year(tpep_pickup_datetime) < 2024) AS before_2024_count
FROM stg_trips
