-- Every snapshot with every file that is live at it, straight from the definition.
SELECT viewed.snapshot_id, viewed.table_name, viewed.version_no, writer.version_no AS added_version,
       viewed.version_no = (SELECT max(version_no) FROM table_snapshots WHERE table_name = viewed.table_name)
           AS is_current,
       file_log.* EXCLUDE (snapshot_id)
FROM file_log
JOIN table_snapshots AS writer USING (snapshot_id)
JOIN table_snapshots AS viewed ON viewed.table_name = writer.table_name AND viewed.version_no >= writer.version_no
QUALIFY row_number() OVER (PARTITION BY viewed.snapshot_id, file_path ORDER BY writer.version_no DESC) = 1
    AND file_action = 'add'
