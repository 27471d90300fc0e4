-- The hourly report after the reload, computed from scratch.
-- uses: lifecycle.reloaded_facts
SELECT hour(tpep_pickup_datetime) AS pickup_hour, count(*) AS trip_count, round(sum(fare_amount), 2) AS total_revenue,
       round(100 * avg(tip_amount / fare_amount), 1) AS avg_tip_pct
FROM reloaded_facts GROUP BY ALL
