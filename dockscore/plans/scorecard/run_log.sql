-- uses: runs=live_run, dated_log
SELECT run, dated_log.*
FROM dated_log JOIN runs ON tran_day >= first_day AND tran_day < dated_before AND posted_day < posted_before
