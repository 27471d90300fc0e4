-- The landed files that are not registered.
-- uses: catalog.landed_files
-- uses: catalog.parsed_registries
SELECT object_path, table_name, size_bytes, modified_at,
       if(parsed_registries.table_name IS NOT NULL AND registered IS NULL, 'blocked', 'pending') AS status
FROM landed_files LEFT JOIN parsed_registries USING (table_name)
WHERE NOT list_contains(coalesce(registered, []), object_path)
