-- The partitions of the fact table under both layouts.
-- uses: plans.trip_facts
SELECT if(load_month < '2025-03', 'month', 'day') AS layout,
       if(load_month < '2025-03', pickup_month, pickup_date) AS partition_start,
       count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM trip_facts GROUP BY ALL
