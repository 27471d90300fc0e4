-- The fact trips in the default range.
-- uses: plans.fct_trips
SELECT * FROM fct_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-02-20 12:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-03-10'
