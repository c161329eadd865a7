-- uses: purchases
SELECT (3 - grouping(family) - grouping(supl_id) - grouping(order_month))::INT AS depth, family, supl_id, order_month,
       sum(spend)::DOUBLE AS spend, count(*) AS line_count, count(DISTINCT poh_id) AS order_count,
       count(DISTINCT item_id) AS item_count
FROM (SELECT *, nullif(right(xdesc, 5), '') AS family FROM purchases LEFT JOIN item_master USING (item_id))
GROUP BY ROLLUP (family, supl_id, order_month)
HAVING count(*) > 0
