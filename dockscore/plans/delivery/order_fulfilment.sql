-- uses: current_lines, log_entries
WITH ordered AS (
    SELECT poh_id, item_id, supl_id, ord_day AS ord_date, sum(ordered)::DECIMAL(28, 5) AS ordered_qty
    FROM current_lines WHERE is_placed AND is_on_order GROUP BY ALL
), receipts AS (
    SELECT xvar_po_id AS poh_id, item_id, tran_day, qty,
           sum(qty) OVER (PARTITION BY xvar_po_id, item_id ORDER BY tran_day) AS net_at_day_end
    FROM log_entries WHERE tran_type = 12 AND tran_day IS NOT NULL
)
SELECT poh_id, item_id, supl_id, ord_date, ordered_qty, sum(greatest(qty, 0))::DECIMAL(28, 5) AS delivered_qty,
       sum(greatest(-qty, 0))::DECIMAL(28, 5) AS returned_qty, min(tran_day) FILTER (qty > 0) AS first_date,
       (first_date - ord_date)::INT AS lead_days, min(tran_day) FILTER (net_at_day_end >= ordered_qty) AS complete_date
FROM ordered LEFT JOIN receipts USING (poh_id, item_id)
GROUP BY poh_id, item_id, supl_id, ord_date, ordered_qty
