-- Every snapshot with its size and its successor's time.
-- uses: catalog.snapshot_sizes
SELECT snapshot_id, table_name, version_no, committed_at, operation,
       lead(version_no) OVER versions IS NULL AS is_current, lead(committed_at) OVER versions AS superseded_at,
       files AS total_files, records AS total_records
FROM snapshot_sizes WINDOW versions AS (PARTITION BY table_name ORDER BY version_no)
