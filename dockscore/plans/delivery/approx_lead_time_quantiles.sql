-- uses: order_fulfilment
WITH scoped AS (
    SELECT 'supplier' AS scope, supl_id AS group_key, lead_days FROM order_fulfilment
    UNION ALL SELECT 'month', strftime(ord_date, '%Y%m'), lead_days FROM order_fulfilment
    UNION ALL SELECT 'all', NULL, lead_days FROM order_fulfilment
)
SELECT scope, group_key, n AS order_items, ladder[(n * 50 + 99) // 100] AS p50_days,
       ladder[(n * 90 + 99) // 100] AS p90_days, ladder[(n * 99 + 99) // 100] AS p99_days
FROM (SELECT scope, group_key, count(*) AS n, list(lead_days ORDER BY lead_days) AS ladder
      FROM scoped WHERE lead_days IS NOT NULL GROUP BY scope, group_key)
