-- Each delivery's audit, and what readers see after it.
-- uses: plans.trip_facts
WITH audits AS (
    SELECT load_month, raw_rows, coalesce(facts, 0) AS trips, fares, (raw_rows - trips) * 10 <= raw_rows AS published
    FROM (SELECT load_month, count(*) AS raw_rows FROM taxi_trips GROUP BY ALL)
    LEFT JOIN (SELECT load_month, count(*) AS facts, sum(fare_amount) AS fares FROM trip_facts GROUP BY ALL)
    USING (load_month)
)
SELECT load_month, raw_rows, raw_rows - trips AS rejected_rows, published,
       (sum(if(published, trips, 0)) OVER so_far)::BIGINT AS visible_trips,
       sum(if(published, fares, 0)) OVER so_far AS visible_revenue
FROM audits WINDOW so_far AS (ORDER BY load_month)
