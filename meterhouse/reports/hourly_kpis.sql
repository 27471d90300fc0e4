-- Demand, revenue and tipping by hour of day.
-- uses: plans.trip_facts
SELECT pickup_hour, count(*) AS trip_count, round(sum(fare_amount), 2) AS total_revenue,
       round(100 * avg(tip_amount / fare_amount), 1) AS avg_tip_pct
FROM trip_facts GROUP BY ALL ORDER BY ALL
