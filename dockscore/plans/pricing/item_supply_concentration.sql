-- uses: purchases
WITH shares AS (
    SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY item_id) AS share,
           amount::DOUBLE / sum(amount) OVER (PARTITION BY supl_id) AS reliance,
           row_number() OVER (PARTITION BY item_id ORDER BY amount DESC, supl_id) AS place
    FROM (SELECT item_id, supl_id, sum(spend) AS amount FROM purchases GROUP BY ALL)
)
SELECT item_id, count(*) AS suppliers, arg_min(supl_id, place) AS top_supl_id, arg_min(share, place) AS top_share,
       sum(share * share) AS concentration, arg_min(reliance, place) AS top_supplier_reliance
FROM shares
GROUP BY item_id
