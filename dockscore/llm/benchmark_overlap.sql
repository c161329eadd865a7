WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL
          SELECT NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark)
),
item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
),
windows AS (
    SELECT DISTINCT item_id, width, words[start] AS word, words[start:start + width - 1] AS passage FROM item_starts
),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE item_id IS NULL
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
),
occurrences AS (
    SELECT doc_id, item_id, place, width FROM ahead JOIN windows ON words = passage WHERE width = 10
    UNION ALL
    SELECT doc_id, item_id, place, width FROM ahead JOIN windows USING (word)
    WHERE width < 10 AND words[1:width] = passage
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE item_id IS NULL
