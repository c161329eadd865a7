-- uses: order_fulfilment, family_items, run_receipt_scores
WITH earlier AS (
    SELECT item_id, lead_days, count(*) OVER item AS order_items,
           2 * sum(delivered_qty) OVER (item ORDER BY lead_days) >= sum(delivered_qty) OVER item AS holds_half
    FROM order_fulfilment WHERE lead_days >= 0 AND ord_date < DATE '2024-01-02'
    WINDOW item AS (PARTITION BY item_id)
), medians AS (
    SELECT item_id, greatest(min(lead_days), 1) AS days FROM earlier WHERE holds_half AND order_items >= 5 GROUP BY ALL
), receipts AS (
    SELECT *, coalesce(days, 18) AS standard_days, (lead_days - standard_days) / ceil(standard_days / 10) AS z
    FROM run_receipt_scores SEMI JOIN family_items USING (item_id) LEFT JOIN medians USING (item_id)
), orders AS (
    SELECT supl_id, item_id, standard_days, poh_id, sum(receipt_score) AS flat,
           sum(CASE WHEN z > 10 THEN 0 ELSE share * (10 - abs(greatest(z, -5))) END) AS own
    FROM receipts GROUP BY ALL
)
SELECT supl_id, item_id, standard_days, avg(own) AS lead_time_score, avg(flat) AS flat_score FROM orders GROUP BY ALL
