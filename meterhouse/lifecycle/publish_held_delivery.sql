-- The deliveries that passed are published first, and then the held ones.
-- uses: plans.trip_facts
WITH audits AS (
    SELECT load_month, coalesce(facts, 0) AS trips, coalesce(fares, 0) AS revenue,
           (raw_rows - trips) * 10 > raw_rows AS was_held
    FROM (SELECT load_month, count(*) AS raw_rows FROM taxi_trips GROUP BY ALL)
    LEFT JOIN (SELECT load_month, count(*) AS facts, sum(fare_amount) AS fares FROM trip_facts GROUP BY ALL)
    USING (load_month)
)
SELECT load_month, was_held, row_number() OVER so_far AS version_no, 1::BIGINT AS times_published,
       trips AS trip_count, (sum(trips) OVER so_far)::BIGINT AS visible_trips,
       sum(revenue) OVER so_far AS visible_revenue
FROM audits WINDOW so_far AS (ORDER BY was_held, load_month)
