-- uses: order_fulfilment
SELECT supl_id,
       CASE WHEN age > 90 THEN '91+' WHEN age > 38 THEN '39-90' WHEN age > 28 THEN '29-38' ELSE '19-28' END AS age_band,
       count(*) AS order_items, count(DISTINCT poh_id) AS order_count,
       count(*) FILTER (delivered_qty = 0) AS never_delivered, sum(outstanding) AS outstanding_qty,
       min(ord_date) AS oldest_ord_date
FROM (SELECT *, DATE '2024-04-01' - ord_date AS age, ordered_qty - delivered_qty + returned_qty AS outstanding
      FROM order_fulfilment)
WHERE age > 18 AND outstanding > 0
GROUP BY ALL
