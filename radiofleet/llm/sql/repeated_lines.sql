WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), triples AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER ahead || chr(10) || lead(line, 2) OVER ahead AS triple
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, triple IS NOT NULL AND row_number() OVER (PARTITION BY triple ORDER BY doc_id, place) > 1 AS repeated
    FROM triples
), covered AS (
    SELECT doc_id, place, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NOT TRUE), '')) AS kept_sha256
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
