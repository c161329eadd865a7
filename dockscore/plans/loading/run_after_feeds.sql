-- uses: live_run
SELECT * REPLACE (DATE '2024-01-17' AS first_day) FROM live_run
