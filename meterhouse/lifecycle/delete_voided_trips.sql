-- The staged trips of each delivery before and after the deletes.
-- uses: plans.stg_trips
SELECT load_month, count(*) AS rows_before, count(voided) AS rows_deleted, count(*) - count(voided) AS rows_after,
       sum(fare_amount) FILTER (voided IS NULL) AS fare_total
FROM stg_trips
LEFT JOIN (
    SELECT DISTINCT medallion_id, tpep_pickup_datetime, 1 AS voided FROM trip_changes WHERE change_type = 'delete'
)
USING (medallion_id, tpep_pickup_datetime)
GROUP BY ALL
