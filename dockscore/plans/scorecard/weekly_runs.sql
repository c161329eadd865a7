-- uses: live_run
SELECT * FROM live_run
UNION ALL
SELECT 'last week', DATE '2023-12-26', DATE '2024-03-25', DATE 'infinity', DATE '2024-03-25'
