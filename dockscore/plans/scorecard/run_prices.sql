-- uses: scored_items=family_items, run_order_lines
SELECT DISTINCT ON (run, supl_id, item_id)
       run, supl_id, item_id, poh_id, ord_date, try_cast(round(price, 3) AS DECIMAL(12, 3)) AS price
FROM run_order_lines SEMI JOIN scored_items USING (item_id)
ORDER BY ord_date DESC, poh_id DESC, poh_rev DESC, pod_id DESC, run_order_lines.price DESC NULLS LAST
