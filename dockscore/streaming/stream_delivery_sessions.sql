-- uses: log_entries
WITH gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY xvar_supl_id ORDER BY micros, entry_id) AS gap
    FROM log_entries WHERE tran_type = 12 AND qty > 0 AND xvar_supl_id IS NOT NULL
)
SELECT xvar_supl_id AS supl_id, make_timestamp(min(micros)) AS started_at, make_timestamp(max(micros)) AS ended_at,
       count(*) AS receipts, sum(qty)::DECIMAL(28, 5) AS received_qty, count(DISTINCT xvar_po_id) AS order_count
FROM (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY xvar_supl_id ORDER BY micros) AS delivery
      FROM gaps)
GROUP BY xvar_supl_id, delivery
