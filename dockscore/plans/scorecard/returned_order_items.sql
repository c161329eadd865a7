-- uses: run_track
SELECT poh_id, supl_id, item_id, count(*) FILTER (received_qty < 0) AS return_rows,
       min(received_date) FILTER (received_qty < 0) AS first_return_date,
       -sum(least(received_qty, 0))::BIGINT AS returned_qty, sum(greatest(received_qty, 0))::BIGINT AS delivered_qty
FROM run_track
WHERE is_returned
GROUP BY poh_id, supl_id, item_id
