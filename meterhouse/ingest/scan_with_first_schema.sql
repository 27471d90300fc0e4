-- Both layouts, matched by column name.
SELECT load_month, count(*) AS row_count, count(tpep_pickup_datetime) AS pickup_count,
       sum(passenger_count)::BIGINT AS passenger_total, sum(trip_distance) AS distance_total,
       sum(fare_amount) AS fare_total, sum(extra) AS extra_total
FROM (FROM taxi_trips UNION ALL BY NAME FROM archive_trips) GROUP BY ALL
