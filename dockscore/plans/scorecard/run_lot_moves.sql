-- uses: run_log
WITH moves AS (
    SELECT * FROM run_log WHERE tran_type = 24 AND item_id IS NOT NULL AND starts_with(lot_comment, 'RCV')
), moved_in AS (
    SELECT run, item_id, lot_label, count(*) AS inspection_moves, sum(qty)::DECIMAL(28, 5) AS inspected_qty
    FROM moves WHERE loc_id = 'RCV' AND xvar_to_loc = 'IQC' GROUP BY ALL
), moved_out AS (
    SELECT run, item_id, lot_comment AS lot_label, count(*) AS pass_moves, sum(qty)::DECIMAL(28, 5) AS passed_qty
    FROM moves WHERE loc_id = 'IQC' AND xvar_to_loc = 'IQC_P' GROUP BY ALL
)
SELECT * FROM moved_in FULL JOIN moved_out USING (run, item_id, lot_label)
