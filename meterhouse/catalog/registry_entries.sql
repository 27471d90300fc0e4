-- Every registered or landed path of the tables whose registry can be read.
-- uses: catalog.landed_files
-- uses: catalog.parsed_registries
SELECT table_name, file_path, known IS NULL AS is_new
FROM (SELECT DISTINCT table_name, unnest(registered) AS file_path, true AS known FROM parsed_registries)
FULL JOIN (SELECT table_name, object_path AS file_path FROM landed_files) USING (table_name, file_path)
WHERE table_name NOT IN (SELECT table_name FROM parsed_registries WHERE registered IS NULL)
