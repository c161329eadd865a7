-- uses: log_entries
SELECT xvar_supl_id AS supl_id, window_start, count(*) FILTER (qty > 0) AS receipts,
       sum(greatest(qty, 0))::DECIMAL(28, 5) AS received_qty, count(*) FILTER (qty < 0) AS return_count,
       sum(greatest(-qty, 0))::DECIMAL(28, 5) AS returned_qty, returned_qty > received_qty * 0.05 AS alert
FROM (SELECT *, date_trunc('week', posted_day)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM log_entries)
WHERE tran_type = 12 AND xvar_supl_id IS NOT NULL AND qty <> 0
GROUP BY xvar_supl_id, window_start
