-- uses: current_lines, log_entries
WITH line_spans AS (
    SELECT poh_id, item_id, pod_id, sum(ordered) OVER (PARTITION BY poh_id, item_id ORDER BY pod_id) AS line_end,
           line_end - ordered AS line_start
    FROM current_lines WHERE is_on_order
), receipt_spans AS (
    SELECT entry_id, xvar_po_id AS poh_id, item_id, qty,
           sum(qty) OVER (PARTITION BY xvar_po_id, item_id ORDER BY tran_day, entry_id) AS receipt_end
    FROM log_entries
    WHERE tran_type = 12 AND qty > 0 AND tran_day IS NOT NULL AND xvar_po_id IS NOT NULL AND item_id IS NOT NULL
), shares AS (
    SELECT entry_id, pod_id, poh_id, item_id,
           least(receipt_end, line_end) - greatest(receipt_end - qty, line_start) AS allocated_qty
    FROM receipt_spans JOIN line_spans USING (poh_id, item_id) WHERE allocated_qty > 0
), excess AS (
    SELECT entry_id, NULL, poh_id, item_id,
           qty - coalesce((SELECT sum(allocated_qty) FROM shares WHERE shares.entry_id = r.entry_id), 0)
    FROM receipt_spans r
)
SELECT * REPLACE (allocated_qty::DECIMAL(18, 5) AS allocated_qty)
FROM (FROM shares UNION ALL FROM excess)
WHERE allocated_qty > 0
