-- The readable registries with all landed files added.
-- uses: catalog.landed_files
-- uses: catalog.parsed_registries
SELECT table_name, list_sort(list_distinct(coalesce(registered, []) || coalesce(landed, []))) AS paths,
       len(paths) AS path_count, len(paths) - len(list_distinct(coalesce(registered, []))) AS added_count
FROM parsed_registries
FULL JOIN (SELECT table_name, list(object_path) AS landed FROM landed_files GROUP BY ALL) USING (table_name)
WHERE parsed_registries.table_name IS NULL OR registered IS NOT NULL
