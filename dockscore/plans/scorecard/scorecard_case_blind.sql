-- uses: headers=folded_headers, lines=folded_lines, log_rows=folded_log, items=folded_items, scorecard_full
SELECT * FROM scorecard_full
