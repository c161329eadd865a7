-- uses: run_dock_receipts
WITH totals AS (
    SELECT run, item_id, supl_id, sum(inspected_qty) AS inspected_qty, sum(passed_qty) AS passed_qty
    FROM run_dock_receipts WHERE is_counted GROUP BY ALL
), whole AS (
    SELECT *, (passed_qty * 100000)::HUGEINT AS a, nullif((inspected_qty * 100000)::HUGEINT, 0) AS b,
           sign(a) * sign(b) * ((200000 * abs(a) + abs(b)) // (2 * abs(b))) AS units
    FROM totals
)
SELECT * EXCLUDE (a, b, units), (try_cast(units AS DECIMAL(10)) * 0.00001)::DECIMAL(10, 5) AS pass_rate FROM whole
