-- The distinct staged trips, whatever delivery brought them.
-- uses: plans.stg_trips
SELECT DISTINCT * EXCLUDE (load_month) FROM stg_trips
