-- uses: run_order_lines
WITH totals AS (
    SELECT run, poh_id, ord_date, supl_id, item_id, trunc(sum(ordered))::BIGINT AS total_ordered,
           trunc(sum(received))::BIGINT AS total_received, sum((price * 1000000)::HUGEINT) AS micro, count(price) AS n
    FROM run_order_lines GROUP BY ALL
)
SELECT * EXCLUDE (micro, n),
       ((sign(micro) * ((2 * abs(micro) + n) // (2 * nullif(n, 0))))::DECIMAL(20)
        * 0.000001)::DECIMAL(20, 6) AS avg_price
FROM totals
