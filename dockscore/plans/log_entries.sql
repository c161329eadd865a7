-- uses: dated_log
SELECT DISTINCT * FROM dated_log
