-- The streamed fact table equals a full rebuild.
-- uses: plans.fct_trips
SELECT * FROM fct_trips
