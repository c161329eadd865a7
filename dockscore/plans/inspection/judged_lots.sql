-- uses: lot_outcomes
SELECT *, outcome <> 'passed' AS faulty, greatest(passed_qty, 0) AS good, greatest(rejected_qty, 0) AS bad
FROM lot_outcomes
WHERE supl_id IS NOT NULL AND outcome IN ('passed', 'mixed', 'failed')
