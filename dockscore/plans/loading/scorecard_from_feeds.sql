-- uses: runs=run_after_feeds, lines=po_lines_merge, log_rows=log_with_exports, scorecard_full
SELECT * FROM scorecard_full
