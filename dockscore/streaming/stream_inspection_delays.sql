-- uses: log_entries
WITH dock AS (
    SELECT *, micros + 72 * 3600000000 AS deadline
    FROM log_entries WHERE loc_id = 'RCV' AND qty > 0 AND item_id IS NOT NULL AND starts_with(lot_comment, 'RCV')
)
SELECT entry_id, item_id, lot_label, xvar_supl_id AS supl_id, qty, make_timestamp(micros) AS posted_at
FROM dock r
WHERE tran_type = 12 AND deadline < (SELECT max(micros) FROM log_entries)
  AND NOT EXISTS (FROM dock m WHERE m.tran_type = 24 AND m.xvar_to_loc = 'IQC' AND m.item_id = r.item_id
                                AND m.lot_label = r.lot_label AND m.micros BETWEEN r.micros AND r.deadline)
