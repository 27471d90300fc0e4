-- The raw trips that break the default rules on amounts.
SELECT 'fare_not_negative' AS rule, load_month, medallion_id, tpep_pickup_datetime, fare_amount, tip_amount
FROM taxi_trips WHERE fare_amount < 0
UNION ALL
SELECT 'tip_is_valid', load_month, medallion_id, tpep_pickup_datetime, fare_amount, tip_amount
FROM taxi_trips WHERE tip_amount < 0 OR isnan(tip_amount)
