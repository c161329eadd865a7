-- uses: run_prices
-- p and s are price and standard times 60,000, which makes both whole numbers.
WITH sorted AS (
    SELECT run, item_id, count(*) AS n, min(price) AS low, max(price) AS high,
           list(price ORDER BY price NULLS FIRST) AS ladder
    FROM run_prices GROUP BY run, item_id
), middles AS (
    SELECT *, ladder[(n + 1) // 2] AS a, ladder[n // 2 + 1] AS b, coalesce(a + b, a * 2, b * 2) AS two_medians
    FROM sorted
), scaled AS (
    SELECT *, (price * 10000)::HUGEINT * 6 AS p, (((low + high) * 2 + two_medians) * 1000)::HUGEINT * 10 AS s,
           (15 * s - 10 * p) * sign(s) AS points
    FROM run_prices JOIN middles USING (run, item_id)
)
SELECT run, item_id, supl_id, price, n, low, high, two_medians / 2 AS median, s / 60000 AS standard,
       (CASE WHEN coalesce(s, 0) = 0 OR points < 0 THEN 0
             WHEN points > 10 * abs(s) THEN 10000
             ELSE (2000 * points + abs(s)) // (2 * abs(s)) END::INT * 0.001)::DECIMAL(12, 3) AS price_score
FROM scaled
