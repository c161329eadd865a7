WITH shaped AS (
    SELECT list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                                         ELSE field END, '')) AS f
    FROM log_export_lines
    WHERE regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){14}')
), records AS (
    SELECT DISTINCT try_cast(f[1] AS BIGINT) AS entry_id, try_cast(f[2] AS TIMESTAMP) AS posted_at, f[3] AS tran_date,
           try_cast(f[4] AS INT) AS tran_type, f[5] AS item_id, f[6] AS rev_id, try_cast(f[7] AS DECIMAL(18, 5)) AS qty,
           f[8] AS job_id, f[9] AS loc_id, f[10] AS xvar_to_loc, f[11] AS lot_comment, f[12] AS xvar_supl_id,
           f[13] AS xvar_po_id, f[14] AS xvar_po_rev
    FROM shaped
    WHERE regexp_full_match(f[1], '-?[0-9]+') AND entry_id IS NOT NULL
      AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND f[2] >= '0001' AND posted_at IS NOT NULL
      AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+') AND tran_type IS NOT NULL)
      AND (f[7] IS NULL OR regexp_full_match(f[7], '-?[0-9]+(\.[0-9]{1,5})?') AND qty IS NOT NULL)
)
SELECT *, entry_id NOT IN (SELECT entry_id FROM inventory_log) AS is_new FROM records
