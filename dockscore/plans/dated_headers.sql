-- uses: headers=po_headers
SELECT *,
       CASE WHEN regexp_full_match(ord_date, '[0-9]{8}') AND ord_date >= '17530101'
            THEN try_strptime(ord_date, '%Y%m%d')::DATE END AS ord_day
FROM headers
