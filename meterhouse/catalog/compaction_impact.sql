-- Each compaction against the version before it.
-- uses: catalog.snapshot_sizes
SELECT snapshot_id, table_name, version_no, lag(files, 1, 0) OVER versions AS files_before, files AS files_after,
       lag(bytes, 1, 0) OVER versions AS bytes_before, bytes AS bytes_after,
       records = lag(records, 1, 0) OVER versions AS rows_preserved
FROM snapshot_sizes WINDOW versions AS (PARTITION BY table_name ORDER BY version_no)
QUALIFY operation = 'compact'
