-- Every day from the calendar's start through its usual end, or through the last fact trip if that is later.
-- uses: plans.trip_facts
SELECT moment::DATE AS date_key, year(moment) AS year, month(moment) AS month, day(moment) AS day,
       dayname(moment) AS day_name, isodow(moment) > 5 AS is_weekend
FROM (
    SELECT unnest(range(DATE '2024-01-01', greatest(max(pickup_date), DATE '2025-05-01') + 1, INTERVAL 1 DAY)) AS moment
    FROM trip_facts
)
