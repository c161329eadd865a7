-- uses: order_fulfilment
WITH observed AS (
    SELECT supl_id, coalesce(first_date < DATE '2024-04-01', false) AS arrived,
           CASE WHEN arrived THEN lead_days ELSE DATE '2024-03-31' - ord_date END::INT AS duration
    FROM order_fulfilment
    WHERE supl_id IS NOT NULL AND ord_date < DATE '2024-04-01' AND (lead_days IS NULL OR lead_days >= 0)
), steps AS (
    SELECT supl_id, duration AS lead_days, at_risk, count(*) AS delivered
    FROM (SELECT *, count(*) OVER (PARTITION BY supl_id ORDER BY duration DESC) AS at_risk FROM observed)
    WHERE arrived GROUP BY ALL
)
SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY supl_id ORDER BY lead_days) AS still_waiting FROM steps
