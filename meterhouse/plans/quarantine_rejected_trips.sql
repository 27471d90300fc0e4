-- The raw trips with a fault, and the first of their faults.
-- uses: plans.trip_faults
SELECT * EXCLUDE (faults),
       if(faults[1] IN ('null_time', 'cross_year', 'inverted', 'before_2009'), 'staging', 'intermediate') AS layer,
       faults[1] AS reason
FROM trip_faults WHERE len(faults) > 0
