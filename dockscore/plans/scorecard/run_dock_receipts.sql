-- uses: active_items, run_log, run_lot_moves
SELECT r.run, r.item_id, r.lot_comment AS lot_label, r.xvar_supl_id AS supl_id, m.inspected_qty, m.passed_qty,
       m.inspection_moves IS NOT NULL AS is_inspected,
       m.inspection_moves IS NOT NULL AND m.pass_moves IS NOT NULL AS is_counted
FROM run_log r
SEMI JOIN active_items USING (item_id)
LEFT JOIN run_lot_moves m ON m.run = r.run AND m.item_id = r.item_id AND m.lot_label = r.lot_comment
WHERE r.tran_type = 12 AND r.loc_id = 'RCV' AND starts_with(r.lot_comment, 'RCV')
