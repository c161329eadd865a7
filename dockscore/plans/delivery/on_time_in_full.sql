-- uses: order_fulfilment
WITH months AS (
    SELECT supl_id, date_trunc('month', ord_date)::DATE AS order_month, count(*) AS order_items,
           count(*) FILTER (met) AS order_items_met, count(DISTINCT poh_id) AS order_count,
           order_count - count(DISTINCT poh_id) FILTER (NOT met) AS orders_met, orders_met / order_count AS otif_rate
    FROM (SELECT *, coalesce(complete_date <= ord_date + 18, false) AS met FROM order_fulfilment)
    WHERE ord_date <= DATE '2024-03-13'
    GROUP BY supl_id, order_month
)
SELECT m.*, p.otif_rate AS previous_rate
FROM months m
LEFT JOIN months p ON p.supl_id IS NOT DISTINCT FROM m.supl_id AND p.order_month + INTERVAL 1 MONTH = m.order_month
