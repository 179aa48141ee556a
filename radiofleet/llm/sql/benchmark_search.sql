WITH texts AS (
    SELECT doc_id, NULL AS item_id, row_number() OVER () AS document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, NULL, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, document, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT document, doc_id, term, count(*) AS tf,
           (sum(count(*)) OVER (PARTITION BY document))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE document IS NOT NULL GROUP BY document, doc_id, term
), corpus AS (
    SELECT count(DISTINCT document) AS n_documents, sum(tf)::BIGINT AS n_terms FROM counts
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_documents) // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE document IS NULL) JOIN counts USING (term), corpus
    GROUP BY item_id, document, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
