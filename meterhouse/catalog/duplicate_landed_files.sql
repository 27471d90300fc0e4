-- The later copies of the same content.
-- uses: catalog.landed_files
SELECT object_path, table_name,
       first(object_path) OVER (PARTITION BY table_name, etag, size_bytes ORDER BY modified_at, object_path)
           AS original_path,
       size_bytes
FROM landed_files WHERE etag IS NOT NULL
QUALIFY object_path <> original_path
