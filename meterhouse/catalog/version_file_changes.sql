-- Each snapshot's paths against those of the one before.
-- uses: catalog.snapshot_sizes
WITH pairs AS (
    SELECT *, coalesce(lag(live_paths) OVER (PARTITION BY table_name ORDER BY version_no), []) AS earlier_paths,
           len(list_intersect(live_paths, earlier_paths)) AS shared
    FROM snapshot_sizes
)
SELECT snapshot_id, table_name, version_no, files - shared AS added_files_count, shared AS existing_files_count,
       len(earlier_paths) - shared AS deleted_files_count
FROM pairs
