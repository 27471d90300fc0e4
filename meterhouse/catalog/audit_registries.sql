-- The paths that are only loaded or only registered.
-- uses: catalog.parsed_registries
WITH loaded AS (
    SELECT table_name, file_path FROM file_log JOIN table_snapshots USING (snapshot_id)
    WHERE file_action = 'add' AND starts_with(file_path, 'landing/')
      AND table_name NOT IN (SELECT table_name FROM parsed_registries WHERE registered IS NULL)
), marked AS (
    SELECT table_name, unnest(registered) AS file_path FROM parsed_registries
)
SELECT *, 'not_in_registry' AS problem FROM (FROM loaded EXCEPT FROM marked)
UNION ALL
SELECT *, 'not_in_table' FROM (FROM marked EXCEPT FROM loaded)
UNION ALL
SELECT table_name, NULL, 'unreadable' FROM parsed_registries WHERE registered IS NULL
