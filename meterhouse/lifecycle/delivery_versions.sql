-- The deliveries, numbered as the versions that append them.
SELECT row_number() OVER (ORDER BY load_month) AS version_no, load_month, count(*) AS row_count,
       sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total
FROM taxi_trips GROUP BY load_month
