-- uses: judged_lots
SELECT supl_id, as_of, count(*) AS lots, sum(good) AS passed_qty, sum(bad) AS rejected_qty,
       sum(good)::DOUBLE / sum(good + bad) AS pass_rate
FROM (SELECT supl_id, good, bad, received_date + unnest(range(1, 91))::INT AS as_of FROM judged_lots)
WHERE as_of BETWEEN DATE '2023-04-02' AND DATE '2024-04-01'
GROUP BY supl_id, as_of
