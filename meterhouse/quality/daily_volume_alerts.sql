-- Each day's trips against the mean of the same weekday in the four weeks before.
-- uses: plans.trip_facts
-- uses: plans.calendar
WITH days AS (
    SELECT date_key, count(pickup_date) AS trip_count FROM calendar LEFT JOIN trip_facts ON pickup_date = date_key
    WHERE date_key BETWEEN DATE '2025-01-01' AND DATE '2025-04-30' GROUP BY ALL
)
SELECT date_key AS pickup_date, trip_count,
       (lag(trip_count, 7) OVER by_day + lag(trip_count, 14) OVER by_day
        + lag(trip_count, 21) OVER by_day + lag(trip_count, 28) OVER by_day) / 4 AS baseline,
       CASE WHEN baseline IS NULL THEN 'unknown' WHEN trip_count < baseline / 2 THEN 'low'
            WHEN trip_count > baseline * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM days WINDOW by_day AS (ORDER BY date_key)
