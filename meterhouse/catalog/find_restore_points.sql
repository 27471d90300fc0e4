-- The damage at every version, from its live files, and the newest version without any.
WITH versions AS (SELECT DISTINCT table_name, version_no FROM table_snapshots),
live AS (
    SELECT viewed.table_name, viewed.version_no, file_path, file_size, record_count
    FROM file_log
    JOIN table_snapshots AS writer USING (snapshot_id)
    JOIN versions AS viewed ON viewed.table_name = writer.table_name AND viewed.version_no >= writer.version_no
    QUALIFY file_action = 'add' AND 1 = row_number() OVER (
        PARTITION BY viewed.table_name, viewed.version_no, file_path ORDER BY writer.version_no DESC, snapshot_id DESC
    )
),
damage AS (
    SELECT table_name, version_no, coalesce(sum(record_count), 0)::BIGINT AS records,
           count(file_path) FILTER (size_bytes IS DISTINCT FROM file_size) AS damaged
    FROM versions LEFT JOIN live USING (table_name, version_no) LEFT JOIN store_objects ON object_path = file_path
    GROUP BY ALL
)
SELECT table_name, max(version_no) AS current_version, arg_max(damaged, version_no) AS damaged_files,
       count(*) FILTER (damaged > 0) AS broken_versions, max(version_no) FILTER (damaged = 0) AS restore_version,
       arg_max(records, version_no) AS current_records,
       arg_max(records, version_no) FILTER (damaged = 0) AS restore_records
FROM damage GROUP BY table_name
