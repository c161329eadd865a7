-- uses: runs=month_start_runs, run_cards
WITH cards AS (SELECT * FROM run_cards JOIN runs USING (run))
SELECT as_of, item_id, supl_id,
       CASE WHEN p.run IS NULL THEN 'added' WHEN r.run IS NULL THEN 'removed' ELSE 'changed' END AS restatement,
       p.total_score AS published_total, r.total_score AS restated_total
FROM (FROM cards WHERE edition = 'published') p
FULL JOIN (FROM cards WHERE edition = 'restated') r USING (as_of, item_id, supl_id)
WHERE p.run IS NULL OR r.run IS NULL OR p.total_score IS DISTINCT FROM r.total_score
