SELECT transcript_id, block_idx, {{call}},
       coalesce(nullif(turn.speaker, ''), nullif(turn.name, ''), 'Unknown') AS speaker,
       coalesce(nullif(turn.text, ''), turn.content) AS text
FROM (SELECT *, (generate_subscripts(structured_content, 1) - 1)::INT AS block_idx,
             unnest(structured_content) AS turn
      FROM transcript_feed)
WHERE turn IS NOT NULL
