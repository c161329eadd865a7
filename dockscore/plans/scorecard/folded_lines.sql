SELECT pod_id, d_type, d_status, ordered, received, price,
       translate(rtrim(COLUMNS('^(poh_id|poh_rev|item_id)$'), ' '),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS "\1"
FROM po_lines
