WITH folded AS (
    SELECT entry_id, posted_at, tran_date, tran_type, qty,
           translate(rtrim(COLUMNS('^(item_id|loc_id|xvar_to_loc|lot_comment|xvar_supl_id|xvar_po_id)$'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS "\1"
    FROM inventory_log
)
SELECT * REPLACE (CASE WHEN tran_type = 24 AND xvar_to_loc = 'IQC' THEN rtrim(split_part(lot_comment, '|', 1), ' ')
                       ELSE lot_comment END AS lot_comment)
FROM folded
