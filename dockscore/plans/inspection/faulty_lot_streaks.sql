-- uses: judged_lots
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY supl_id, item_id) AS pair_lots,
           row_number() OVER (PARTITION BY supl_id, item_id ORDER BY received_date, lot_label) AS turn,
           row_number() OVER (PARTITION BY supl_id, item_id, faulty ORDER BY received_date, lot_label) AS turn_of_kind
    FROM judged_lots
)
SELECT supl_id, item_id, arg_min(lot_label, turn) AS first_lot_label, min(received_date) AS start_date,
       max(received_date) AS end_date, count(*) AS lots, sum(rejected_qty) AS rejected_qty,
       bool_or(turn = pair_lots) AS is_ongoing
FROM numbered
WHERE faulty
GROUP BY supl_id, item_id, turn - turn_of_kind
HAVING count(*) >= 3
