-- uses: dated_log
WITH entries AS (
    SELECT * FROM dated_log WHERE qty > 0 AND item_id IS NOT NULL AND starts_with(lot_comment, 'RCV')
), arrivals AS (
    SELECT item_id, lot_label, min(micros) AS arrived, min(posted_day) AS arrival_day
    FROM entries WHERE tran_type = 12 AND loc_id = 'RCV' GROUP BY ALL
), inspections AS (
    SELECT item_id, lot_label, min(micros) AS entered FROM entries JOIN arrivals USING (item_id, lot_label)
    WHERE tran_type = 24 AND loc_id = 'RCV' AND xvar_to_loc = 'IQC' AND micros >= arrived GROUP BY ALL
), verdicts AS (
    SELECT item_id, lot_label, min(micros) AS judged FROM entries JOIN inspections USING (item_id, lot_label)
    WHERE tran_type = 24 AND loc_id = 'IQC' AND xvar_to_loc IN ('IQC_P', 'IQC_F') AND micros >= entered GROUP BY ALL
)
SELECT date_trunc('week', arrival_day)::DATE AS week_start, count(*) AS arrived_lots, count(entered) AS entered_lots,
       count(judged) AS judged_lots, quantile_cont((entered - arrived) / 3.6e9, 0.5) AS median_hours_to_enter,
       quantile_cont((judged - arrived) / 3.6e9, 0.5) AS median_hours_to_verdict,
       quantile_cont((judged - arrived) / 3.6e9, 0.9) AS p90_hours_to_verdict
FROM arrivals LEFT JOIN inspections USING (item_id, lot_label) LEFT JOIN verdicts USING (item_id, lot_label)
GROUP BY ALL
