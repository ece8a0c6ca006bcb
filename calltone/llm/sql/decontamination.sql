WITH words AS (
    SELECT is_item, id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS pieces
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    )
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), passages AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), sought AS (
    SELECT id AS item_id, passage FROM passages WHERE is_item
), quotes AS (
    SELECT DISTINCT id, item_id, true AS quoted FROM passages JOIN sought USING (passage) WHERE NOT is_item
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) LEFT JOIN quotes USING (id, item_id) WHERE NOT is_item
    GROUP BY id, item_id, size, quoted HAVING quoted OR 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
