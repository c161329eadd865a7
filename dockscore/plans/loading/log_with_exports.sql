-- uses: log_export_load
SELECT * FROM inventory_log
UNION ALL BY NAME
SELECT * EXCLUDE (is_new) FROM log_export_load WHERE is_new
