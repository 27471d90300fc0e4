-- The raw trips after all reissues, each with the issue of its month.
-- uses: lifecycle.reloaded_trips
SELECT load_month,
       1 + (load_month IN (SELECT load_month FROM taxi_trips INTERSECT SELECT load_month FROM reissued_trips))::BIGINT
           AS issue_no,
       * EXCLUDE (load_month)
FROM reloaded_trips
