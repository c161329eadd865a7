-- uses: current_lines
SELECT poh_id, pod_id, item_id, supl_id, ord_day, date_trunc('month', ord_day)::DATE AS order_month, ordered, price,
       ordered * price AS spend
FROM current_lines
WHERE is_placed AND is_on_order AND supl_id IS NOT NULL AND price > 0
