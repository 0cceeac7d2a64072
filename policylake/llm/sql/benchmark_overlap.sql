WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT
        side,
        id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
),
windows AS (
    SELECT
        side,
        id,
        width,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(
            range(1, len(words) - width + 2),
            lambda n: array_to_string(words[n : n + width - 1], ' ')
        )) AS phrase
    FROM split
    JOIN widths ON side = 'document' OR width = least(len(words), 10)
),
hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d
    JOIN windows i USING (phrase)
    WHERE d.side = 'document' AND i.side = 'item'
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split
LEFT JOIN hit_words USING (id)
WHERE side = 'document'
GROUP BY id
