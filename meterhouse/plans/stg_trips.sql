-- The raw trips whose timestamps make sense.
SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND tpep_dropoff_datetime
  AND date_diff('year', tpep_pickup_datetime, tpep_dropoff_datetime) = 0
