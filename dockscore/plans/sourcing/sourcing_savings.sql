-- uses: latest_item_prices, scorecard_full, current_lines
WITH best AS (
    SELECT DISTINCT ON (item_id) item_id, supl_id AS best_supl_id, price AS best_price
    FROM scorecard_full JOIN latest_item_prices USING (item_id, supl_id)
    WHERE lead_time_score >= 5 AND pass_rate_score >= 5 AND price > 0
    ORDER BY price, supl_id
), volumes AS (
    SELECT item_id, supl_id, sum(ordered) AS qty
    FROM current_lines WHERE is_placed AND is_on_order AND ord_day >= DATE '2024-01-02' GROUP BY ALL
)
SELECT item_id, supl_id, price, best_supl_id, best_price, coalesce(qty, 0)::DECIMAL(28, 5) AS ordered_qty,
       ordered_qty::DOUBLE * (price - best_price) AS saving
FROM latest_item_prices JOIN best USING (item_id) LEFT JOIN volumes USING (item_id, supl_id)
WHERE supl_id IS NOT NULL AND price > best_price
