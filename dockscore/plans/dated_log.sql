-- uses: log_rows=inventory_log
SELECT *,
       CASE WHEN regexp_full_match(tran_date, '[0-9]{8}') AND tran_date >= '17530101'
            THEN try_strptime(tran_date, '%Y%m%d')::DATE END AS tran_day,
       split_part(lot_comment, '|', 1) AS lot_label,
       epoch_us(posted_at) AS micros,
       make_timestamp(epoch_us(posted_at))::DATE AS posted_day
FROM log_rows
