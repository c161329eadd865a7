-- uses: family_items, run_receipt_scores
WITH trials AS (
    SELECT *, (lead_days - standard_days) / ceil(standard_days / 10) AS z
    FROM (SELECT *, unnest([10, 14, 18, 21, 30, 45]) AS standard_days FROM run_receipt_scores)
    SEMI JOIN family_items USING (item_id)
), orders AS (
    SELECT standard_days, supl_id, item_id, poh_id,
           sum(CASE WHEN z > 10 THEN 0 ELSE share * (10 - abs(greatest(z, -5))) END) AS score
    FROM trials GROUP BY ALL
), pairs AS (
    SELECT standard_days, supl_id, item_id, avg(score) AS lead_time_score FROM orders GROUP BY ALL
)
SELECT *, lead_time_score IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
FROM pairs
WINDOW best_first AS (PARTITION BY supl_id, item_id ORDER BY round(lead_time_score, 9) DESC NULLS LAST, standard_days)
