SELECT transcript_id, encoding, container, coalesce(len(elements), 0)::INT AS elements,
       coalesce(turns, 0)::INT AS turns
FROM ({{payloads}})
LEFT JOIN (SELECT transcript_id, count(*) AS turns FROM ({{extract_turns}}) GROUP BY ALL)
    USING (transcript_id)
