-- The rows that each cleaning rule catches and leaves, per delivery.
-- uses: plans.trip_faults
WITH checked AS (
    SELECT load_month, faults,
           ['null_time', 'cross_year', 'inverted', 'before_2009', 'fare', 'distance', 'tip', 'before_2024'] AS rules,
           if(len(faults) = 0, 9, list_position(rules, faults[1])) AS first_fault,
           unnest(range(1, 9)) AS rule_no
    FROM trip_faults
)
SELECT load_month, rule_no, rules[rule_no] AS rule,
       count(*) FILTER (list_contains(faults, rules[rule_no])) AS matching_rows,
       count(*) FILTER (first_fault = rule_no) AS removed_rows,
       count(*) FILTER (first_fault > rule_no) AS remaining_rows
FROM checked GROUP BY ALL
