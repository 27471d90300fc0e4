-- The current files that a query for March 2025 needs.
-- uses: catalog.live_files
SELECT table_name, count(*) AS live_files, sum(file_size)::BIGINT AS live_bytes,
       count(*) FILTER (NOT skipped) AS needed_files, sum(if(skipped, 0, file_size))::BIGINT AS needed_bytes,
       (live_bytes - needed_bytes) / nullif(live_bytes, 0) AS skipped_share
FROM (
    SELECT *, coalesce(max_pickup < TIMESTAMP '2025-03-01' OR min_pickup >= TIMESTAMP '2025-04-01', false) AS skipped
    FROM live_files WHERE is_current
)
GROUP BY table_name
