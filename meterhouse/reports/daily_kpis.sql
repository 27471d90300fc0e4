-- Demand, revenue and tipping for each day of the calendar.
-- uses: plans.trip_facts
-- uses: plans.calendar
SELECT date_key, day_name, is_weekend, count(pickup_date) AS trip_count,
       coalesce(sum(fare_amount), 0) AS total_revenue, 100 * avg(tip_pct) AS avg_tip_pct,
       (sum(trip_count) OVER (ORDER BY date_key RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS trips_7d
FROM calendar LEFT JOIN trip_facts ON pickup_date = date_key
GROUP BY date_key, day_name, is_weekend
