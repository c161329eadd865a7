SELECT *, NULL::BIGINT AS last_change_id FROM po_lines ANTI JOIN po_line_changes USING (poh_id, poh_rev, pod_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_op), change_id AS last_change_id
FROM (SELECT DISTINCT ON (poh_id, poh_rev, pod_id) * FROM po_line_changes ORDER BY change_id DESC)
WHERE change_op <> 'D'
