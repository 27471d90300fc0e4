-- The rows that the original and the reissued deliveries hold a different number of times.
SELECT * EXCLUDE (side), count(*) FILTER (side = 'left') AS left_count, count(*) FILTER (side = 'right') AS right_count
FROM (
    SELECT *, 'left' AS side FROM taxi_trips WHERE load_month IN (SELECT load_month FROM reissued_trips)
    UNION ALL
    SELECT *, 'right' FROM reissued_trips
)
GROUP BY ALL HAVING left_count <> right_count
