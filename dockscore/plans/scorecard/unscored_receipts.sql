-- uses: log_entries, dated_headers, run_track
SELECT entry_id, xvar_po_id AS poh_id, item_id, qty,
       CASE WHEN tran_day IS NULL THEN 'bad_date'
            WHEN xvar_po_id IS NULL THEN 'no_order_id'
            WHEN xvar_po_id NOT IN (SELECT h.poh_id FROM dated_headers h) THEN 'unknown_order'
            WHEN NOT starts_with(xvar_po_id, 'PMS') THEN 'other_order_kind'
            WHEN xvar_po_id NOT IN (SELECT h.poh_id FROM dated_headers h WHERE po_status IN (1, 2)) THEN 'order_status'
            WHEN xvar_po_id NOT IN (SELECT h.poh_id FROM dated_headers h
                                    WHERE po_status IN (1, 2) AND ord_day >= DATE '2024-01-02') THEN 'order_date'
            ELSE 'no_line' END AS reason
FROM log_entries ANTI JOIN run_track USING (entry_id)
WHERE tran_type = 12 AND (tran_day IS NULL OR tran_day >= DATE '2024-01-02')
