-- uses: rated_cards
SELECT item_id, supl_id, total_score, rank() OVER (item ORDER BY total_score DESC)::INT AS item_rank,
       count(*) OVER item - 1 AS rivals, (max(total_score) OVER item - total_score)::DECIMAL(19, 7) AS gap_to_best,
       EXISTS (FROM rated_cards r
               WHERE r.item_id = c.item_id AND r.total_score > c.total_score AND r.price_score >= c.price_score
                 AND r.lead_time_score >= c.lead_time_score AND r.pass_rate_score >= c.pass_rate_score) AS is_dominated
FROM rated_cards c
WINDOW item AS (PARTITION BY item_id)
