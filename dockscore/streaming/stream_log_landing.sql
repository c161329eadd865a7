-- uses: log_entries
SELECT date_trunc('month', tran_day)::DATE AS tran_month, tran_type, count(*) AS entries,
       coalesce(sum(qty), 0)::DECIMAL(28, 5) AS total_qty, count(*) FILTER (tran_day < posted_day) AS backdated
FROM log_entries
GROUP BY tran_month, tran_type
