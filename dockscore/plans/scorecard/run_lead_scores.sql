-- uses: scored_items=family_items, run_order_scores
SELECT run, supl_id, item_id, avg(order_score) AS lead_time_score, count(*) AS scored_orders,
       try_cast(round(try_cast(avg(order_score) AS DECIMAL(38, 9)), 3) AS DECIMAL(12, 3)) AS stored_lead_score
FROM run_order_scores SEMI JOIN scored_items USING (item_id)
GROUP BY run, supl_id, item_id
