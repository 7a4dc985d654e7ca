WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
words AS (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
places AS (
    SELECT doc_id, item_id, place,
           list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
),
windows AS (SELECT item_id, ahead AS phrase FROM places WHERE doc_id IS NULL AND (len(ahead) = 10 OR place = 1)),
tried AS (
    SELECT doc_id, place, ahead[1:size] AS phrase
    FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows)
    WHERE doc_id IS NOT NULL
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit FROM tried JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
