-- Today's trips and the archive in today's schema.
SELECT * FROM taxi_trips
UNION ALL BY NAME
SELECT * EXCLUDE (meter_note)
       RENAME (pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime, surcharge AS extra)
FROM archive_trips
