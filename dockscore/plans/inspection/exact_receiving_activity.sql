-- uses: dated_log
SELECT as_of, count(DISTINCT xvar_supl_id) AS supplier_count, count(DISTINCT item_id) AS item_count,
       count(DISTINCT (item_id, lot_label)) FILTER (item_id IS NOT NULL AND starts_with(lot_label, 'RCV')) AS lot_count
FROM (SELECT *, tran_day + unnest(range(1, 91))::INT AS as_of FROM dated_log WHERE tran_type = 12 AND qty > 0)
WHERE as_of BETWEEN DATE '2023-04-02' AND DATE '2024-04-01'
GROUP BY as_of
