-- uses: items=item_master
SELECT DISTINCT item_id, nullif(right(xdesc, 5), '') AS family
FROM items
WHERE item_type IN (0, 2) AND item_status = 0
