-- uses: dated_headers
-- The lines of each order's greatest revision.
SELECT l.*, h.supl_id, h.ord_day,
       h.po_status IN (1, 2) AND starts_with(h.poh_id, 'PMS') AND h.ord_day IS NOT NULL AS is_placed,
       l.d_type = 0 AND l.d_status IN (1, 2) AND l.item_id IS NOT NULL AND l.ordered > 0 AS is_on_order
FROM po_lines l
JOIN (SELECT * FROM dated_headers QUALIFY poh_rev = max(poh_rev) OVER (PARTITION BY poh_id)) h USING (poh_id, poh_rev)
