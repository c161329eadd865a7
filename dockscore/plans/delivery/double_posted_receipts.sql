-- uses: log_entries
SELECT entry_id, lag(entry_id) OVER alike AS previous_entry_id,
       (micros - lag(micros) OVER alike) // 1000000 AS gap_seconds, xvar_po_id AS poh_id, item_id, qty
FROM log_entries
WHERE tran_type = 12 AND qty > 0 AND xvar_po_id IS NOT NULL AND item_id IS NOT NULL
WINDOW alike AS (PARTITION BY xvar_po_id, item_id, qty, lot_comment ORDER BY micros, entry_id)
QUALIFY micros - lag(micros) OVER alike <= 600000000
