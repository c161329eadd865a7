-- uses: price_report, lead_time_report, quality_report, run_track, run_dock_receipts
WITH marks AS (
    SELECT item_id, supl_id, 'price' AS mark FROM price_report
    UNION SELECT item_id, supl_id, 'lead' FROM lead_time_report
    UNION SELECT item_id, supl_id, 'quality' FROM quality_report
    UNION SELECT item_id, supl_id, 'tracked' FROM run_track
    UNION SELECT item_id, supl_id, 'docked' FROM run_dock_receipts
    UNION SELECT item_id, supl_id, 'inspected' FROM run_dock_receipts WHERE is_inspected
)
SELECT item_id, supl_id,
       CASE WHEN 'price' NOT IN has THEN 'no_order' END AS price_gap,
       CASE WHEN 'lead' IN has THEN NULL WHEN 'price' NOT IN has THEN 'no_order'
            WHEN 'tracked' IN has THEN 'returned' ELSE 'not_received' END AS lead_gap,
       CASE WHEN 'quality' IN has THEN NULL WHEN 'docked' NOT IN has THEN 'no_receipt'
            WHEN 'inspected' NOT IN has THEN 'not_inspected' ELSE 'nothing_passed' END AS quality_gap
FROM (SELECT item_id, supl_id, list(mark) AS has FROM marks WHERE supl_id IS NOT NULL GROUP BY ALL)
WHERE len(list_intersect(has, ['price', 'lead', 'quality'])) IN (1, 2)
