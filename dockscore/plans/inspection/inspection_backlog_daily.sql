-- uses: log_entries
WITH days AS (
    SELECT item_id, tran_day AS stock_date,
           coalesce(sum(qty) FILTER (xvar_to_loc = 'IQC'), 0)::DECIMAL(28, 5) AS qty_in,
           coalesce(sum(qty) FILTER (loc_id = 'IQC'), 0)::DECIMAL(28, 5) AS qty_out
    FROM log_entries
    WHERE tran_type = 24 AND tran_day IS NOT NULL AND item_id IS NOT NULL AND qty IS NOT NULL
      AND 'IQC' IN (loc_id, xvar_to_loc)
    GROUP BY item_id, tran_day
)
SELECT *, sum(qty_in - qty_out) OVER ledger AS backlog_qty,
       (lead(stock_date) OVER ledger - stock_date)::INT AS days_held
FROM days
WINDOW ledger AS (PARTITION BY item_id ORDER BY stock_date)
