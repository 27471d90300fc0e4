-- The deletes and the valid upserts that have a whole trip key.
SELECT * FROM trip_changes
WHERE medallion_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND (
    change_type = 'delete'
    OR change_type = 'upsert'
       AND tpep_pickup_datetime BETWEEN TIMESTAMP '2024-01-01' AND tpep_dropoff_datetime
       AND date_diff('year', tpep_pickup_datetime, tpep_dropoff_datetime) = 0
       AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
       AND (tip_amount >= 0 OR isnan(tip_amount))
)
