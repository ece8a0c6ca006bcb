WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents)
), worded AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY place) AS step
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), removed AS (
    SELECT doc_id, place, true AS gone FROM worded
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
), pairs AS (
    -- Equal lines that follow each other in both places have the same shift and stretch.
    SELECT own.doc_id, own.place, own.step, other.doc_id AS source, own.step - other.step AS shift,
           own.step - row_number() OVER (PARTITION BY own.doc_id, source, shift ORDER BY own.step) AS stretch
    FROM worded own JOIN worded other USING (line) WHERE (other.doc_id, other.step) < (own.doc_id, own.step)
), copies AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, source, shift, stretch ORDER BY step DESC) AS n_lines FROM pairs
), widest AS (
    -- All places that begin with the same one or two lines, each with the first of them.
    SELECT *, step - shift AS source_step FROM copies, (VALUES (1), (2)) depths(depth) WHERE n_lines >= depth
    QUALIFY row_number() OVER (PARTITION BY doc_id, step, depth ORDER BY source, shift DESC) = 1
), longest AS (
    FROM (SELECT * REPLACE (min(n_lines) OVER (PARTITION BY source, source_step, depth) AS n_lines) FROM widest)
    QUALIFY row_number() OVER (PARTITION BY doc_id, step ORDER BY n_lines DESC) = 1
), runs AS (
    SELECT doc_id, list({line: place - 1, n_lines: n_lines, source_doc_id: source} ORDER BY place) AS runs
    FROM (FROM longest QUALIFY step + n_lines > coalesce(max(step + n_lines) OVER (
        PARTITION BY doc_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(runs, []) AS repeated_runs
FROM documents LEFT JOIN rebuilt USING (doc_id) LEFT JOIN runs USING (doc_id)
