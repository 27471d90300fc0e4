-- The rows appended after version 1. Version 3 is the compaction.
-- uses: lifecycle.delivery_versions
SELECT taxi_trips.*, if(version_no > 2, version_no + 1, version_no) AS version_no
FROM taxi_trips JOIN delivery_versions USING (load_month) WHERE delivery_versions.version_no > 1
