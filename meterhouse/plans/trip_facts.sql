-- The fact trips, with all their raw columns.
-- uses: plans.int_trips_enriched
SELECT *, tpep_pickup_datetime::DATE AS pickup_date, hour(tpep_pickup_datetime) AS pickup_hour,
       date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month
FROM int_trips_enriched
