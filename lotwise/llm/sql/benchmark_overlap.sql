WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), phrases AS (
    SELECT id AS item_id, words[place:place + 9] AS phrase
    FROM split, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(place)
    WHERE side = 'item' AND len(words) > 0
), words AS (
    SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split WHERE side = 'document'
), windows AS (
    SELECT id, place, list(word) OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM (SELECT id, place, size, run[:size] AS phrase
          FROM windows, (SELECT DISTINCT len(phrase) AS size FROM phrases)
          WHERE size <= len(run))
    JOIN phrases USING (phrase)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE side = 'document'
