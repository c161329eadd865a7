-- uses: run_order_totals, run_log
SELECT t.*, r.entry_id, r.tran_day AS received_date, trunc(r.qty)::BIGINT AS received_qty,
       (r.tran_day - t.ord_date)::INT AS lead_days,
       count(*) FILTER (trunc(r.qty) < 0) OVER (PARTITION BY t.run, t.poh_id, t.item_id) > 0 AS is_returned
FROM run_order_totals t
JOIN run_log r ON r.run = t.run AND r.tran_type = 12 AND r.xvar_po_id = t.poh_id AND r.item_id = t.item_id
