-- The rows that reach each layer, per delivery and vendor.
-- uses: plans.trip_faults
SELECT load_month, vendor_id, count(*) AS raw_rows,
       count(*) FILTER (NOT list_has_any(faults, ['null_time', 'cross_year', 'inverted', 'before_2009']))
           AS staging_rows,
       count(*) FILTER (len(faults) = 0) AS fact_rows, (raw_rows - fact_rows) / raw_rows AS rejected_share,
       (raw_rows - fact_rows) * 10 > raw_rows AS alert
FROM trip_faults GROUP BY load_month, vendor_id
