WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts
), marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([strpos(filter_order, failed) FOR failed IN split(fails, '') IF failed <> '']), 6) AS exit
    FROM judged LEFT JOIN marks USING (doc_id), orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (exit > step) AS kept,
       count(*) FILTER (exit = step) AS removed,
       count(*) FILTER (exit < step AND contains(fails, letter)) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (exit = step AND good) AS good_lost,
       count(*) FILTER (exit = step AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM fates GROUP BY part, filter_order, fates.step, letter
