-- uses: runs=live_run, lines=po_lines, dated_headers
SELECT run, poh_id, poh_rev, pod_id, ord_day AS ord_date, supl_id, item_id, ordered, received, price
FROM lines
JOIN dated_headers USING (poh_id, poh_rev)
JOIN runs ON ord_day >= first_day AND ord_day < ordered_before
WHERE starts_with(poh_id, 'PMS') AND po_status IN (1, 2) AND d_type = 0 AND d_status IN (1, 2) AND item_id IS NOT NULL
