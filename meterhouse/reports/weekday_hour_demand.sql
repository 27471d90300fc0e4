-- Demand, revenue and tipping for each hour of the week.
-- uses: plans.trip_facts
SELECT dayname(moment) AS day_name, hour(moment) AS pickup_hour, count(pickup_date) AS trip_count,
       coalesce(sum(fare_amount), 0) AS total_revenue, 100 * avg(tip_pct) AS avg_tip_pct,
       trip_count / nullif(sum(trip_count) OVER (PARTITION BY dayname(moment)), 0) AS day_share,
       rank() OVER (ORDER BY trip_count DESC) AS demand_rank
FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-08', INTERVAL 1 HOUR) AS week(moment)
LEFT JOIN trip_facts ON isodow(pickup_date) = isodow(moment) AND trip_facts.pickup_hour = hour(moment)
GROUP BY moment
