-- uses: log_entries
WITH entries AS (
    SELECT *, tran_type = 12 AND loc_id = 'RCV' AND qty > 0 AS is_receipt,
           CASE WHEN tran_type = 24 THEN [loc_id, xvar_to_loc] END AS route
    FROM log_entries WHERE tran_day IS NOT NULL AND item_id IS NOT NULL AND starts_with(lot_label, 'RCV')
)
SELECT item_id, lot_label,
       CASE WHEN count(DISTINCT xvar_supl_id) FILTER (is_receipt) = 1
            THEN max(xvar_supl_id) FILTER (is_receipt) END AS supl_id,
       min(tran_day) FILTER (is_receipt) AS received_date, sum(qty) FILTER (is_receipt)::DECIMAL(28, 5) AS received_qty,
       coalesce(sum(qty) FILTER (route = ['RCV', 'IQC']), 0)::DECIMAL(28, 5) AS inspected_qty,
       coalesce(sum(qty) FILTER (route = ['IQC', 'IQC_P']), 0)::DECIMAL(28, 5) AS passed_qty,
       coalesce(sum(qty) FILTER (route = ['IQC', 'IQC_F']), 0)::DECIMAL(28, 5) AS rejected_qty,
       CASE WHEN rejected_qty > 0 THEN if(passed_qty > 0, 'mixed', 'failed') WHEN passed_qty > 0 THEN 'passed'
            WHEN inspected_qty > 0 THEN 'waiting' ELSE 'uninspected' END AS outcome
FROM entries
GROUP BY item_id, lot_label
HAVING bool_or(is_receipt)
