-- uses: runs=weekly_runs, run_cards
WITH cards AS (SELECT *, [price_score, lead_time_score, pass_rate_score, total_score] AS scores FROM run_cards)
SELECT item_id, supl_id,
       CASE WHEN o.run IS NULL THEN 'insert' WHEN n.run IS NULL THEN 'delete'
            WHEN o.scores IS DISTINCT FROM n.scores THEN 'update' ELSE 'unchanged' END AS merge_action,
       o.total_score AS old_total, n.total_score AS new_total
FROM (FROM cards WHERE run = 'last week') o FULL JOIN (FROM cards WHERE run = 'live') n USING (item_id, supl_id)
