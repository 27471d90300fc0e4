-- The files that are live at exactly one of the target and the current version.
-- uses: catalog.live_files
SELECT table_name, file_path, target_version, if(bool_or(is_current), 'remove', 'add') AS file_action,
       max(record_count) AS record_count, file_path IN (SELECT object_path FROM store_objects) AS object_exists
FROM live_files
JOIN (
    SELECT table_name, max(version_no) AS target_version FROM table_snapshots
    WHERE committed_at <= TIMESTAMP '2025-04-01' GROUP BY ALL
) USING (table_name)
WHERE is_current OR version_no = target_version
GROUP BY table_name, file_path, target_version HAVING bool_or(is_current) <> bool_or(version_no = target_version)
