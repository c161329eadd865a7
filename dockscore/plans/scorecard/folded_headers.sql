SELECT po_status, ord_date,
       translate(rtrim(COLUMNS('^(poh_id|poh_rev|supl_id)$'), ' '),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS "\1"
FROM po_headers
