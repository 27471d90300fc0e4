-- The old data files that no snapshot names.
SELECT object_path, split_part(object_path, '/', 2) AS table_name, size_bytes, modified_at FROM store_objects
WHERE regexp_matches(object_path, '^warehouse/[^/]+/data/') AND modified_at < TIMESTAMP '2025-04-28'
  AND object_path NOT IN (SELECT file_path FROM file_log JOIN table_snapshots USING (snapshot_id))
