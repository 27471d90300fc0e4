-- Percentiles of the tip share, picked from each hour's sorted values.
-- uses: plans.trip_facts
SELECT pickup_hour, n AS trip_count, shares[(25 * n + 99) // 100] AS p25, shares[(50 * n + 99) // 100] AS p50,
       shares[(75 * n + 99) // 100] AS p75, shares[(95 * n + 99) // 100] AS p95
FROM (
    SELECT pickup_hour, count(*) AS n, list_sort(list(tip_pct)) AS shares FROM trip_facts
    WHERE isfinite(tip_amount) GROUP BY ALL
)
