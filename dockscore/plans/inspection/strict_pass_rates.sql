-- uses: judged_lots, active_items, supplier_pass_rates
WITH totals AS (
    SELECT item_id, supl_id, count(*) AS lots, count(*) FILTER (outcome = 'failed') AS failed_lots,
           (sum(good) * 100000)::HUGEINT AS a, (sum(good + bad) * 100000)::HUGEINT AS b
    FROM judged_lots SEMI JOIN active_items USING (item_id)
    WHERE received_date >= DATE '2024-01-02' GROUP BY item_id, supl_id
)
SELECT item_id, supl_id, lots, failed_lots,
       (((200000 * a + b) // (2 * b))::INT * 0.00001)::DECIMAL(10, 5) AS strict_rate,
       pass_rate AS reported_rate, (pass_rate - strict_rate)::DECIMAL(11, 5) AS overstatement
FROM totals LEFT JOIN supplier_pass_rates USING (item_id, supl_id)
