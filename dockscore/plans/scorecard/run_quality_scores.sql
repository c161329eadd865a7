-- uses: scored_items=family_items, run_pass_rates, run_rate_standards
-- r and s are rate and standard times 600,000, which makes both whole numbers. The score is top / bottom.
WITH fractions AS (
    SELECT *, (pass_rate * 100000)::HUGEINT * 6 AS r,
           CASE WHEN r > s THEN 600000 - s WHEN r < s THEN s ELSE 1 END AS bottom,
           CASE WHEN r > s THEN 5 * (bottom + r - s) WHEN r < s THEN 5 * r WHEN r = s THEN 5 END AS top,
           top / nullif(bottom, 0) AS unlimited,
           CASE WHEN r > s AND unlimited > 10 THEN 10 WHEN r < s AND unlimited < 0 THEN 0 END AS limited,
           sign(top) * sign(bottom) * ((200000 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0)) AS units
    FROM run_pass_rates JOIN run_rate_standards USING (run, item_id) SEMI JOIN scored_items USING (item_id)
)
SELECT run, item_id, supl_id, pass_rate, s / 600000 AS standard,
       CASE WHEN top IS NULL THEN 9999999 ELSE coalesce(limited, unlimited) END AS pass_rate_score,
       (try_cast(coalesce(limited * 100000, units) AS DECIMAL(10)) * 0.00001)::DECIMAL(10, 5) AS stored_quality_score
FROM fractions
