-- The partitions with two or more small files.
-- uses: catalog.live_files
SELECT table_name, partition_month, count(*) AS live_files, count(*) FILTER (small) AS small_files,
       (sum(file_size) FILTER (small))::BIGINT AS small_bytes,
       (sum(record_count) FILTER (small))::BIGINT AS small_records,
       greatest(ceil(small_bytes / 134217728), 1)::BIGINT AS target_files,
       count(*) - small_files + target_files AS files_after
FROM (SELECT *, file_size < 33554432 AS small FROM live_files WHERE is_current)
GROUP BY table_name, partition_month HAVING small_files >= 2
