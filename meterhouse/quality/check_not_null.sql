-- The nulls in every column of the raw trips.
SELECT column_name, row_count, row_count - filled AS failures, row_count = filled AS passed
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM taxi_trips)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
