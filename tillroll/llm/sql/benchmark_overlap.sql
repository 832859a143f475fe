-- Every stretch of every document, compared with every window of the benchmark.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([words[start:start + 9] FOR start IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) + 1)) AS start,
        unnest([words[first:first + size - 1] FOR first IN range(1, len(words) + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS covered,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
        FROM stretches JOIN windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(covered, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
