-- The report of the seven data tests.
-- uses: plans.stg_trips
-- uses: plans.int_trips_enriched
-- uses: plans.fct_trips
-- uses: plans.calendar
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_trips' AS model, 'tpep_pickup_datetime' AS column_name, 'not_null' AS test,
           count(*) AS model_rows, count(*) - count(tpep_pickup_datetime) AS failures
    FROM stg_trips
    UNION ALL
    SELECT 'int_trips_enriched', 'tpep_pickup_datetime', 'not_null', count(*), count(*) - count(tpep_pickup_datetime)
    FROM int_trips_enriched
    UNION ALL
    SELECT 'int_trips_enriched', 'tip_pct', 'not_null', count(*), count(*) - count(tip_pct) FROM int_trips_enriched
    UNION ALL
    SELECT 'int_trips_enriched', 'fare_per_mile', 'not_null', count(*), count(*) - count(fare_per_mile)
    FROM int_trips_enriched
    UNION ALL
    SELECT 'fct_trips', 'tpep_pickup_datetime', 'not_null', count(*), count(*) - count(tpep_pickup_datetime)
    FROM fct_trips
    UNION ALL
    SELECT 'dim_date', 'date_key', 'not_null', count(*), count(*) - count(date_key) FROM calendar
    UNION ALL
    SELECT 'dim_date', 'date_key', 'unique', sum(copies)::BIGINT, count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM calendar GROUP BY date_key)
)
