-- uses: purchases
WITH baskets AS (
    SELECT supl_id, item_id, order_month, median(price::DOUBLE) AS unit_price, sum(ordered)::DOUBLE AS qty
    FROM purchases GROUP BY ALL
), links AS (
    SELECT b.supl_id, b.order_month, count(p.qty) AS matched_items,
           sum(p.qty * b.unit_price) / sum(p.qty * p.unit_price) AS month_link
    FROM baskets b
    LEFT JOIN baskets p ON p.supl_id = b.supl_id AND p.item_id = b.item_id
         AND p.order_month + INTERVAL 1 MONTH = b.order_month
    GROUP BY b.supl_id, b.order_month
)
SELECT *, 100 * coalesce(product(month_link) OVER (PARTITION BY supl_id ORDER BY order_month), 1) AS price_index
FROM links
