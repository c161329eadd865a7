-- uses: purchases
WITH RECURSIVE pairs AS (
    SELECT DISTINCT item_id, supl_id FROM purchases
), links AS (
    SELECT DISTINCT a.supl_id, b.supl_id AS neighbour FROM pairs a JOIN pairs b USING (item_id)
), reached(supl_id, origin) AS (
    SELECT supl_id, supl_id FROM links GROUP BY supl_id HAVING min(neighbour) = supl_id
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (supl_id)
), members AS (
    SELECT supl_id, min(origin) AS cluster_id FROM reached GROUP BY supl_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT supl_id) AS cluster_suppliers, count(DISTINCT item_id) AS cluster_items
    FROM members JOIN pairs USING (supl_id) GROUP BY cluster_id
)
SELECT * FROM members JOIN sizes USING (cluster_id)
