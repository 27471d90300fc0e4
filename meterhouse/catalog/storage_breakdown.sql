-- Each table's objects by what they are used for.
-- uses: catalog.live_files
WITH usages AS (
    SELECT if(len(parts) >= 3, parts[2], NULL) AS table_name, size_bytes, CASE
        WHEN object_path IN (SELECT file_path FROM live_files WHERE is_current) THEN 'live'
        WHEN object_path IN (SELECT file_path FROM file_log JOIN table_snapshots USING (snapshot_id)) THEN 'history'
        WHEN parts[3] = 'metadata' THEN 'metadata'
        ELSE 'unreferenced'
    END AS usage
    FROM (SELECT *, string_split(object_path, '/') AS parts FROM store_objects)
)
SELECT table_name, usage, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY table_name), 0) AS byte_share
FROM usages GROUP BY table_name, usage
