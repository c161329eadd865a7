-- uses: rated_cards, purchases
WITH suppliers AS (
    SELECT supl_id, count(DISTINCT item_id) AS scored_items, sum(p.spend)::DOUBLE AS spend,
           sum(c.price * p.spend) / sum(p.spend) AS price_score, sum(lead * p.spend) / sum(p.spend) AS lead_time_score,
           sum(quality * p.spend) / sum(p.spend) AS pass_rate_score
    FROM rated_cards c JOIN purchases p USING (item_id, supl_id)
    WHERE ord_day >= DATE '2024-01-02'
    GROUP BY supl_id
)
SELECT *, (price_score + lead_time_score + pass_rate_score) / 3 AS total_score,
       rank() OVER (ORDER BY round(total_score, 9) DESC)::INT AS league_rank
FROM suppliers
