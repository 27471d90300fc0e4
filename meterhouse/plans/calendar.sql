-- The calendar dimension.
SELECT date_key, year(date_key) AS year, month(date_key) AS month, day(date_key) AS day,
       strftime(date_key, '%A') AS day_name, isodow(date_key) > 5 AS is_weekend
FROM (SELECT DATE '2024-01-01' + n::INTEGER AS date_key FROM range(487) AS days(n))
