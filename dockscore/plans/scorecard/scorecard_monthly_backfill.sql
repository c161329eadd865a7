-- uses: runs=month_start_runs, run_cards
WITH cards AS (SELECT as_of, run_cards.* EXCLUDE (run) FROM run_cards JOIN runs USING (run) WHERE edition = 'restated')
SELECT c.*, (c.total_score - p.total_score)::DECIMAL(19, 7) AS total_change
FROM cards c
LEFT JOIN cards p ON p.item_id = c.item_id AND p.supl_id = c.supl_id AND p.as_of + INTERVAL 1 MONTH = c.as_of
