-- The dates and zones of fact trips that have no parent.
-- uses: plans.trip_facts
SELECT column_name, missing_value, count(*) AS failing_rows
FROM (
    SELECT 'pickup_date' AS column_name, pickup_date::VARCHAR AS missing_value FROM trip_facts
    WHERE pickup_date NOT BETWEEN DATE '2024-01-01' AND DATE '2025-05-01'
    UNION ALL
    SELECT 'pu_location_id', pu_location_id::VARCHAR
    FROM trip_facts ANTI JOIN taxi_zones ON location_id = pu_location_id
    UNION ALL
    SELECT 'do_location_id', do_location_id::VARCHAR
    FROM trip_facts ANTI JOIN taxi_zones ON location_id = do_location_id
)
WHERE missing_value IS NOT NULL GROUP BY ALL
