-- uses: run_track
SELECT *, received_qty / nullif(total_ordered, 0) AS share,
       CASE WHEN lead_days > 38 THEN 0 ELSE share * (10 - abs(greatest(lead_days, 8) - 18) / 2) END AS receipt_score
FROM run_track
WHERE NOT is_returned
