SELECT xvar_supl_id AS supl_id, item_id, count(*) AS receipts, sum(count(*)) OVER ()::BIGINT AS total_receipts
FROM inventory_log
WHERE tran_type = 12 AND qty > 0 AND xvar_supl_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY xvar_supl_id, item_id
QUALIFY receipts * 1000 >= total_receipts
