-- uses: run_lot_moves
SELECT item_id, lot_label, coalesce(inspection_moves, 0) AS inspection_moves, inspected_qty,
       coalesce(pass_moves, 0) AS pass_moves, passed_qty
FROM run_lot_moves
