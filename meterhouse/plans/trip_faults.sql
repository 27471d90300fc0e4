-- The raw trips, each with the list of all its faults in the order of the rules.
SELECT *, list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time' END,
    CASE WHEN year(tpep_pickup_datetime) <> year(tpep_dropoff_datetime) THEN 'cross_year' END,
    CASE WHEN tpep_pickup_datetime > tpep_dropoff_datetime THEN 'inverted' END,
    CASE WHEN year(tpep_pickup_datetime) < 2009 THEN 'before_2009' END,
    CASE WHEN fare_amount IS NULL OR isnan(fare_amount) OR fare_amount <= 0 OR fare_amount > 500 THEN 'fare' END,
    CASE WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 OR trip_distance > 100
         THEN 'distance' END,
    CASE WHEN tip_amount IS NULL OR tip_amount < 0 THEN 'tip' END,
    CASE WHEN year(tpep_pickup_datetime) < 2024 THEN 'before_2024' END
], lambda fault: fault IS NOT NULL) AS faults
FROM taxi_trips
