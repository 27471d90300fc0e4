-- The fact table's months before and after the reload.
-- uses: plans.trip_facts
-- uses: lifecycle.reloaded_facts
SELECT pickup_month, count(*) FILTER (NOT reloaded) AS trips_before, count(*) FILTER (reloaded) AS trips_after,
       sum(fare_amount) FILTER (reloaded) AS fare_total,
       bool_or(load_month IN (SELECT load_month FROM reissued_trips)) AS affected
FROM (
    SELECT pickup_month, load_month, fare_amount, false AS reloaded FROM trip_facts
    UNION ALL
    SELECT pickup_month, load_month, fare_amount, true FROM reloaded_facts
)
GROUP BY pickup_month
