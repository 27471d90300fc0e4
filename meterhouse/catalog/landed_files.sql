-- The Parquet objects in the landing areas.
SELECT *, split_part(object_path, '/', 2) AS table_name FROM store_objects
WHERE regexp_matches(object_path, '^landing/[^/]+/') AND ends_with(object_path, '.parquet')
