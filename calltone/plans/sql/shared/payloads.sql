-- Each transcript's encoding and list of turns. A Python literal is rewritten as JSON piece by
-- piece, which covers the literals that repr() gives for JSON-like values.
WITH rewritten AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(structured_content, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|.$$),
        lambda piece: CASE
            WHEN length(piece) > 1 AND piece[1] IN ('''', '"') THEN '"' || array_to_string(
                list_transform(
                    regexp_extract_all(piece[2:-2], '(?s)\\x..|\\U.{8}|\\.|"|[^\\"]+'),
                    lambda part: CASE
                        WHEN part = '"' THEN '\"'
                        WHEN part = '\''' THEN ''''
                        WHEN part[1:2] = '\x' THEN '\u00' || part[3:]
                        WHEN part[1:2] = '\U' THEN chr(('0x' || part[3:])::INT)
                        ELSE part END), '') || '"'
            WHEN piece = 'None' THEN 'null'
            WHEN piece IN ('True', 'False') THEN lower(piece)
            ELSE piece END), '') AS literal
    FROM transcripts
), decoded AS (
    SELECT transcript_id, {{call}},
           CASE WHEN coalesce(structured_content, '') = '' THEN 'missing'
                WHEN json_valid(structured_content) THEN 'json'
                WHEN json_valid(literal) THEN 'python' ELSE 'unreadable' END AS encoding,
           (CASE encoding WHEN 'json' THEN structured_content
                          WHEN 'python' THEN literal END)::JSON AS payload
    FROM rewritten
)
SELECT * EXCLUDE (payload),
       CASE 'ARRAY' WHEN json_type(payload) THEN 'list'
                    WHEN json_type(payload, '$.segments') THEN 'segments'
                    WHEN json_type(payload, '$.blocks') THEN 'blocks'
                    WHEN json_type(payload, '$.content') THEN 'content'
                    WHEN json_type(payload, '$.dialogue') THEN 'dialogue' END AS container,
       json_extract(CASE container WHEN 'list' THEN payload
                                   ELSE json_extract(payload, '$.' || container) END,
                    '$[*]') AS elements
FROM decoded
