-- uses: lot_outcomes, price_history_intervals
SELECT l.supl_id, date_trunc('month', received_date)::DATE AS receipt_month, count(*) AS lots,
       count(*) - count(price) AS unpriced_lots, coalesce(sum(received_qty * price::DOUBLE), 0) AS received_value,
       coalesce(sum(greatest(rejected_qty, 0) * price::DOUBLE), 0) AS rejected_value,
       rejected_value / nullif(received_value, 0) AS rejected_share
FROM lot_outcomes l
LEFT JOIN price_history_intervals p ON p.supl_id = l.supl_id AND p.item_id = l.item_id
     AND valid_from <= received_date AND received_date < coalesce(valid_to, DATE 'infinity')
WHERE l.supl_id IS NOT NULL
GROUP BY l.supl_id, receipt_month
