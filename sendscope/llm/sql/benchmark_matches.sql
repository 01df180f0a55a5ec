WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), counts AS (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
        count(DISTINCT id) OVER () AS n_documents,
        count(*) OVER (PARTITION BY term) AS n_holders,
        floor(1000 * ln((2 * n_documents + 2) / (2 * n_holders + 1)))::BIGINT AS weight,
        10 + 90 * sum(tf) OVER (PARTITION BY id) * n_documents // sum(tf) OVER () AS length_norm
    FROM counts WHERE kind = 'document'
), scores AS (
    SELECT id AS item_id, doc_id,
        sum(weight * (1000000000 * postings.tf // (1000 * postings.tf + 8 * length_norm)))::BIGINT
            AS score
    FROM counts JOIN postings USING (term)
    WHERE kind = 'item'
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
