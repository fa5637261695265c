WITH split AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), positions AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), runs AS MATERIALIZED (
    SELECT is_item, id, n_words, position,
           list(word) OVER (PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM positions
), windows AS MATERIALIZED (
    SELECT id AS item_id, run, len(run) AS length FROM runs WHERE is_item AND position <= greatest(n_words - 12, 1)
), stretches AS (
    SELECT id, position, run[1:length] AS run FROM runs, (SELECT DISTINCT length FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(position, position + length)) AS hit
    FROM stretches JOIN windows USING (run)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words
