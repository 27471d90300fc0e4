-- The default metrics for every subset of the default dimensions.
-- uses: plans.trip_facts
SELECT ['pickup_month,is_weekend,payment_type', 'pickup_month,is_weekend', 'pickup_month,payment_type', 'pickup_month',
        'is_weekend,payment_type', 'is_weekend', 'payment_type', 'total'
       ][grouping(pickup_month, is_weekend, payment_type) + 1] AS grouped_by,
       pickup_month, is_weekend, payment_type, count(*) AS trip_count, sum(fare_amount) AS total_revenue,
       avg(trip_distance) AS avg_trip_distance, 100 * avg(tip_pct) AS avg_tip_pct
FROM (SELECT *, isodow(pickup_date) > 5 AS is_weekend FROM trip_facts)
GROUP BY CUBE (pickup_month, is_weekend, payment_type) HAVING count(*) > 0
