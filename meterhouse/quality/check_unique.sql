-- The trip keys that repeat.
SELECT medallion_id, tpep_pickup_datetime, count(*) AS n_records FROM taxi_trips
WHERE medallion_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
