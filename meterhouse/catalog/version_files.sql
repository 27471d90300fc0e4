-- The files of every snapshot.
-- uses: catalog.live_files
SELECT snapshot_id, table_name, version_no, file_path, record_count, added_version FROM live_files
