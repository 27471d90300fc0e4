-- The files that only expired snapshots need.
-- uses: catalog.live_files
SELECT table_name, file_path, max(version_no) AS last_version, arg_max(file_size, version_no) AS file_size,
       starts_with(file_path, 'warehouse/' || table_name || '/') AS deletable
FROM live_files
WHERE file_path NOT IN (
    SELECT file_path FROM live_files JOIN table_snapshots USING (snapshot_id)
    WHERE is_current OR committed_at >= TIMESTAMP '2025-04-01' OR len(tags) > 0
)
GROUP BY table_name, file_path
