-- uses: rated_cards
WITH scoped AS (
    SELECT 'family' AS scope, family, price, lead, quality FROM rated_cards
    UNION ALL SELECT 'all', NULL, price, lead, quality FROM rated_cards
), points AS (
    SELECT scope, family, 'price_lead' AS score_pair, price AS x, lead AS y FROM scoped
    UNION ALL SELECT scope, family, 'price_quality', price, quality FROM scoped
    UNION ALL SELECT scope, family, 'lead_quality', lead, quality FROM scoped
), ranked AS (
    SELECT *, (rank() OVER (g ORDER BY x) + count(*) OVER (g ORDER BY x)) / 2 AS x_rank,
           (rank() OVER (g ORDER BY y) + count(*) OVER (g ORDER BY y)) / 2 AS y_rank
    FROM points WINDOW g AS (PARTITION BY scope, family, score_pair)
)
SELECT scope, family, score_pair, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
GROUP BY scope, family, score_pair
