-- uses: purchases
WITH days AS (
    SELECT DISTINCT ON (supl_id, item_id, ord_day) supl_id, item_id, ord_day, price
    FROM purchases ORDER BY poh_id DESC, pod_id DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY supl_id, item_id ORDER BY ord_day)
              - row_number() OVER (PARTITION BY supl_id, item_id, price ORDER BY ord_day) AS island
    FROM days
), periods AS (
    SELECT supl_id, item_id, price, island, min(ord_day) AS valid_from, count(*) AS order_days FROM islands GROUP BY ALL
)
SELECT supl_id, item_id, valid_from, lead(valid_from) OVER turns AS valid_to, price,
       lag(price) OVER turns AS previous_price, order_days
FROM periods
WINDOW turns AS (PARTITION BY supl_id, item_id ORDER BY valid_from)
