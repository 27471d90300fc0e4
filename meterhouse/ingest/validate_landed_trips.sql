-- The text trips, typed and checked.
WITH fields AS (
    SELECT line_id, load_month, unnest(range(7)) AS position,
           unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
                   'fare_amount', 'tip_amount', 'payment_type']) AS field,
           coalesce(trim(unnest([tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                                 fare_amount, tip_amount, payment_type]), ' '), '') AS text
    FROM text_trips
), checked AS (
    SELECT *, CASE
        WHEN position < 2 THEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND text >= '1900'
                               AND try_cast(text AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM text
        WHEN position IN (2, 6) THEN regexp_full_match(text, '-?\d{1,9}')
        ELSE regexp_full_match(text, '-?\d{1,9}(\.\d{1,9})?')
    END AS fits
    FROM fields
)
SELECT line_id, load_month,
       (max(text) FILTER (fits AND position = 0))::TIMESTAMP AS tpep_pickup_datetime,
       (max(text) FILTER (fits AND position = 1))::TIMESTAMP AS tpep_dropoff_datetime,
       (max(text) FILTER (fits AND position = 2))::BIGINT AS passenger_count,
       (max(text) FILTER (fits AND position = 3))::DOUBLE AS trip_distance,
       (max(text) FILTER (fits AND position = 4))::DOUBLE AS fare_amount,
       (max(text) FILTER (fits AND position = 5))::DOUBLE AS tip_amount,
       (max(text) FILTER (fits AND position = 6))::BIGINT AS payment_type,
       coalesce(string_agg(field, ',' ORDER BY position) FILTER (NOT fits AND (text <> '' OR position = 0)), '')
           AS bad_columns,
       bad_columns = '' AS accepted
FROM checked GROUP BY line_id, load_month
