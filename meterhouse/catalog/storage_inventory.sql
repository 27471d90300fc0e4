-- The objects by bucket, table and kind.
SELECT parts[1] AS bucket, if(len(parts) >= 3, parts[2], NULL) AS table_name,
       CASE WHEN object_path LIKE '%.metadata.json' THEN 'metadata' WHEN object_path LIKE '%.avro' THEN 'manifest'
            WHEN object_path LIKE '%.parquet' THEN 'data' ELSE 'other' END AS kind,
       count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS newest_modified, max(object_path) AS last_path
FROM (SELECT *, string_split(object_path, '/') AS parts FROM store_objects) GROUP BY ALL
