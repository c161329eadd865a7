-- uses: run_dock_receipts
SELECT item_id, lot_label, supl_id, count(*) AS receipt_rows, inspected_qty, passed_qty
FROM run_dock_receipts
WHERE is_counted
GROUP BY ALL
