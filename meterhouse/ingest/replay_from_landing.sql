-- The rebuilt raw table equals what was delivered.
SELECT * FROM taxi_trips
