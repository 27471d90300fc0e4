-- Tipping by hour, payment type and trip length.
-- uses: plans.trip_facts
SELECT pickup_hour, payment_type,
       CASE WHEN trip_distance <= 2 THEN 'short' WHEN trip_distance <= 10 THEN 'medium' ELSE 'long' END
           AS distance_band,
       count(*) AS trip_count, avg((tip_amount <> 0)::INTEGER) AS tipped_share, 100 * avg(tip_pct) AS avg_tip_pct,
       100 * avg(tip_pct) FILTER (tip_amount <> 0) AS tipped_avg_tip_pct
FROM trip_facts GROUP BY ALL
