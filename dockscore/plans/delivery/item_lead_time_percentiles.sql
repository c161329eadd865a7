-- uses: order_fulfilment
WITH running AS (
    SELECT item_id, lead_days, delivered_qty AS weight, sum(delivered_qty) OVER (PARTITION BY item_id) AS whole,
           sum(delivered_qty) OVER (PARTITION BY item_id ORDER BY lead_days) AS held
    FROM order_fulfilment WHERE lead_days >= 0
)
SELECT item_id, count(*) AS order_items, sum(weight) AS delivered_qty,
       min(lead_days) FILTER (held >= whole * 0.5) AS p50_days, min(lead_days) FILTER (held >= whole * 0.9) AS p90_days,
       min(lead_days) FILTER (held >= whole * 0.95) AS p95_days,
       sum(weight * lead_days)::DOUBLE / sum(weight) AS mean_days,
       coalesce(sum(weight) FILTER (lead_days <= 18), 0)::DOUBLE / sum(weight) AS within_standard
FROM running
GROUP BY item_id
