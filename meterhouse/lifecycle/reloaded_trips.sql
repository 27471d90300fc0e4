-- The raw trips once the reissued deliveries have replaced their originals.
SELECT * FROM taxi_trips WHERE load_month NOT IN (SELECT load_month FROM reissued_trips)
UNION ALL
SELECT * FROM reissued_trips
