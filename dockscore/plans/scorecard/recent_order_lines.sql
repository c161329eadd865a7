-- uses: family_items, run_order_lines
SELECT * EXCLUDE (run) FROM run_order_lines SEMI JOIN family_items USING (item_id)
