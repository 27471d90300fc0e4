-- The deliveries in each version.
-- uses: lifecycle.delivery_versions
-- uses: lifecycle.reloaded_trips
SELECT later.version_no, held.* EXCLUDE (version_no)
FROM delivery_versions AS later JOIN delivery_versions AS held ON held.version_no <= later.version_no
UNION ALL
SELECT (SELECT count(*) + 1 FROM delivery_versions), load_month, count(*), sum(fare_amount), sum(tip_amount)
FROM reloaded_trips GROUP BY load_month
