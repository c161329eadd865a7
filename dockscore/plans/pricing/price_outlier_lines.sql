-- uses: purchases
-- Prices are counted in quarters of a millionth, so that both medians are whole numbers.
WITH priced AS (
    SELECT *, (price * 4000000)::HUGEINT AS units FROM purchases QUALIFY count(*) OVER (PARTITION BY item_id) >= 5
), centres AS (
    SELECT item_id, (quantile_disc(units, 0.5) - quantile_disc(-units, 0.5)) // 2 AS centre FROM priced GROUP BY item_id
), measured AS (
    SELECT *, abs(units - centre) AS distance FROM priced JOIN centres USING (item_id)
), spreads AS (
    SELECT item_id, (quantile_disc(distance, 0.5) - quantile_disc(-distance, 0.5)) // 2 AS spread
    FROM measured GROUP BY item_id
)
SELECT poh_id, pod_id, item_id, supl_id, price, centre / 4000000 AS median_price, spread / 4000000 AS median_deviation
FROM measured JOIN spreads USING (item_id)
WHERE distance > 5 * spread AND 2 * distance > centre
