-- uses: run_pass_rates
WITH sorted AS (
    SELECT run, item_id, count(*) AS n, min(pass_rate) AS low, max(pass_rate) AS high,
           list(pass_rate ORDER BY pass_rate NULLS FIRST) AS ladder
    FROM run_pass_rates GROUP BY run, item_id
)
SELECT run, item_id, n, low, high, ladder[(n + 1) // 2] AS a, ladder[n // 2 + 1] AS b,
       coalesce(a + b, a * 2, b * 2) AS two_medians, (((low + high) * 2 + two_medians) * 100000)::HUGEINT AS s
FROM sorted
