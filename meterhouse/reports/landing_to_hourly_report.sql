-- The hourly report as of each delivery.
-- uses: plans.trip_facts
SELECT through_month, pickup_hour, count(*) AS trip_count, round(sum(fare_amount), 2) AS total_revenue,
       round(100 * avg(tip_amount / fare_amount), 1) AS avg_tip_pct
FROM trip_facts JOIN (SELECT DISTINCT load_month AS through_month FROM taxi_trips) ON load_month <= through_month
GROUP BY ALL
