-- The table at each of the default times.
-- uses: lifecycle.delivery_versions
SELECT as_of, max(version_no) AS version_no, max(committed_at) AS committed_at,
       coalesce(sum(row_count), 0)::BIGINT AS row_count, sum(fare_total) AS fare_total
FROM unnest(['2025-01-15', '2025-02-01 06:00:00', '2025-04-01 05:59:59', '2025-04-15', '2025-06-01']::TIMESTAMP[])
    AS times(as_of)
LEFT JOIN (
    SELECT *, (load_month || '-01 06:00:00')::TIMESTAMP + INTERVAL 1 MONTH AS committed_at FROM delivery_versions
)
ON committed_at <= as_of
GROUP BY as_of
