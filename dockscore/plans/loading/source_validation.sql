-- uses: dated_headers, dated_log
WITH header_counts AS (
    SELECT 'po_headers' AS table_name, count(*) AS total_rows, count(*) - count(ord_day) AS bad_date,
           count(*) - count(supl_id) AS no_supplier,
           count(*) FILTER (length(poh_id) > 14 OR length(supl_id) > 6) AS long_id
    FROM dated_headers
), line_counts AS (
    SELECT 'po_lines' AS table_name, count(*) AS total_rows, count(*) FILTER (h.poh_id IS NULL) AS no_header,
           count(*) FILTER (d_type = 0 AND i.item_id IS NULL) AS unknown_item,
           count(*) FILTER (d_type = 0 AND coalesce(ordered, 0) < 1) AS bad_quantity,
           count(*) FILTER (d_type = 0 AND coalesce(price, 0) <= 0) AS bad_price
    FROM po_lines l
    LEFT JOIN po_headers h ON h.poh_id = l.poh_id AND h.poh_rev = l.poh_rev
    LEFT JOIN item_master i ON i.item_id = l.item_id
), log_counts AS (
    SELECT 'inventory_log' AS table_name, count(*) AS total_rows, count(*) - count(tran_day) AS bad_date,
           count(*) - count(i.item_id) AS unknown_item, count(*) - count(qty) AS no_quantity,
           count(*) - count(DISTINCT entry_id) AS repeated
    FROM dated_log l LEFT JOIN item_master i ON i.item_id = l.item_id
), item_counts AS (
    SELECT 'item_master' AS table_name, count(*) AS total_rows, count(*) FILTER (length(item_id) > 20) AS long_id
    FROM item_master
), counts AS (
    FROM header_counts UNION ALL BY NAME FROM line_counts
    UNION ALL BY NAME FROM log_counts UNION ALL BY NAME FROM item_counts
)
SELECT table_name, rule, bad_rows, total_rows
FROM counts UNPIVOT (bad_rows FOR rule IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
