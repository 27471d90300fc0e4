-- The current files that are lost or have another size.
-- uses: catalog.live_files
SELECT table_name, file_path, if(object_path IS NULL, 'missing', 'size_mismatch') AS problem,
       record_count, file_size, size_bytes
FROM live_files LEFT JOIN store_objects ON object_path = file_path
WHERE is_current AND size_bytes IS DISTINCT FROM file_size
