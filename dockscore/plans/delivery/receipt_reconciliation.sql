-- uses: current_lines, log_entries
WITH booked AS (
    SELECT poh_id, item_id, sum(coalesce(received, 0))::DECIMAL(28, 5) AS booked_qty
    FROM current_lines WHERE d_type = 0 AND item_id IS NOT NULL GROUP BY ALL
), logged AS (
    SELECT xvar_po_id AS poh_id, item_id, sum(coalesce(qty, 0))::DECIMAL(28, 5) AS logged_qty
    FROM log_entries WHERE tran_type = 12 AND xvar_po_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT *, (coalesce(booked_qty, 0) - coalesce(logged_qty, 0))::DECIMAL(29, 5) AS difference,
       CASE WHEN logged_qty IS NULL THEN 'not_logged' WHEN booked_qty IS NULL THEN 'not_ordered'
            ELSE 'quantity_differs' END AS finding
FROM booked FULL JOIN logged USING (poh_id, item_id)
WHERE difference <> 0
