-- The earliest trips that end before they start.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime FROM taxi_trips
WHERE tpep_pickup_datetime > tpep_dropoff_datetime
ORDER BY ALL LIMIT 20
