-- uses: dated_headers
WITH revisions AS (
    SELECT poh_id, item_id, poh_rev, ord_day, supl_id, sum(coalesce(ordered, 0)) AS qty, max(price) AS top_price
    FROM po_lines JOIN dated_headers USING (poh_id, poh_rev)
    WHERE po_status IN (1, 2) AND starts_with(poh_id, 'PMS') AND ord_day IS NOT NULL
      AND d_type = 0 AND d_status IN (1, 2) AND item_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, qty <> lag(qty) OVER turns AS new_qty,
           row_number() OVER turns > 1 AND top_price IS DISTINCT FROM lag(top_price) OVER turns AS new_price
    FROM revisions WINDOW turns AS (PARTITION BY poh_id, item_id ORDER BY poh_rev)
)
SELECT poh_id, item_id, count(*) AS revisions, max(poh_rev) AS latest_rev, sum(qty) AS counted_qty,
       arg_max(qty, poh_rev)::DECIMAL(28, 5) AS latest_qty, count(DISTINCT (ord_day, supl_id)) AS receipt_copies,
       count(*) FILTER (new_qty) AS quantity_changes, count(*) FILTER (new_price) AS price_changes
FROM steps
GROUP BY poh_id, item_id
HAVING count(*) > 1
