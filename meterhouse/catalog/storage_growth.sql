-- Each table's size at its highest version of each day.
-- uses: catalog.snapshot_sizes
WITH days AS (
    SELECT table_name, committed_at::DATE AS commit_date, count(*) AS commits, max(version_no) AS version_no,
           arg_max(files, version_no) AS live_files, arg_max(bytes, version_no) AS live_bytes
    FROM snapshot_sizes GROUP BY ALL
), first_adds AS (
    SELECT table_name, min(version_no) AS first_version, arg_min(file_size, version_no) AS first_size
    FROM file_log JOIN table_snapshots USING (snapshot_id) WHERE file_action = 'add' GROUP BY table_name, file_path
)
SELECT days.*, count(first_version) AS retained_files, coalesce(sum(first_size), 0)::BIGINT AS retained_bytes
FROM days LEFT JOIN first_adds ON first_adds.table_name = days.table_name AND first_version <= version_no
GROUP BY ALL
