-- uses: purchases
WITH running AS (
    SELECT *, row_number() OVER ranking AS spend_rank, sum(amount) OVER ranking AS held, sum(amount) OVER () AS whole
    FROM (SELECT item_id, sum(spend) AS amount FROM purchases GROUP BY item_id)
    WINDOW ranking AS (ORDER BY amount DESC, item_id)
)
SELECT item_id, amount::DOUBLE AS spend, spend_rank, held::DOUBLE / whole AS cumulative_share,
       CASE WHEN (held - amount) * 5 < whole * 4 THEN 'A' WHEN (held - amount) * 20 < whole * 19 THEN 'B'
            ELSE 'C' END AS spend_class
FROM running
