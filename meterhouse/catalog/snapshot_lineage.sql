-- Each snapshot's root and depth, by walking up one parent at a time.
WITH RECURSIVE links AS (
    SELECT child.snapshot_id, child.table_name, child.version_no, parent.snapshot_id AS parent_id,
           child.version_no = max(child.version_no) OVER (PARTITION BY child.table_name) AS is_current,
           count(*) OVER (PARTITION BY child.table_name) AS commits
    FROM table_snapshots AS child
    LEFT JOIN table_snapshots AS parent ON parent.snapshot_id = child.parent_id AND parent.table_name = child.table_name
), walk AS (
    SELECT snapshot_id AS origin, is_current, snapshot_id AS reached, parent_id, 0::BIGINT AS steps FROM links
    UNION ALL
    SELECT origin, walk.is_current, snapshot_id, links.parent_id, steps + 1
    FROM walk JOIN links ON snapshot_id = walk.parent_id WHERE steps < commits
)
SELECT snapshot_id, table_name, version_no, reached AS root_id, steps AS depth,
       snapshot_id IN (SELECT reached FROM walk WHERE is_current) AS is_current_ancestor
FROM links LEFT JOIN (FROM walk WHERE parent_id IS NULL) ON origin = snapshot_id
