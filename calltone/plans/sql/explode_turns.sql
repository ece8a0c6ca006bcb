WITH elements AS (
    SELECT transcript_id, (generate_subscripts(elements, 1) - 1)::INT AS block_idx, {{call}},
           unnest(elements) AS element
    FROM ({{payloads}})
), objects AS (
    -- Reversed, so that the last of repeated keys is found first.
    SELECT *, list_reverse(json_keys(element)) AS names,
           list_transform(list_reverse(json_extract(element, '$.*')), lambda field: CASE
               WHEN field::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
               THEN field END) AS filled
    FROM elements WHERE json_type(element) = 'OBJECT'
), resolved AS (
    SELECT *,
           coalesce(filled[list_position(names, 'speaker')],
                    filled[list_position(names, 'name')]) AS who,
           coalesce(filled[list_position(names, 'text')],
                    filled[list_position(names, 'content')]) AS what
    FROM objects
)
SELECT transcript_id, block_idx, {{call}},
       coalesce(json_extract_string(who, '$'), 'Unknown') AS speaker,
       CASE WHEN json_type(what) = 'VARCHAR' THEN json_extract_string(what, '$') END AS text
FROM resolved
