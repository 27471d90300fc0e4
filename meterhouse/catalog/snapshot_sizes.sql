-- Every snapshot with the paths, bytes and records that are live at it.
-- uses: catalog.live_files
SELECT table_snapshots.*, coalesce(paths, []) AS live_paths, len(live_paths) AS files,
       coalesce(size, 0)::BIGINT AS bytes, coalesce(record_sum, 0)::BIGINT AS records
FROM table_snapshots
LEFT JOIN (
    SELECT snapshot_id, list(file_path) AS paths, sum(file_size) AS size, sum(record_count) AS record_sum
    FROM live_files GROUP BY ALL
) USING (snapshot_id)
