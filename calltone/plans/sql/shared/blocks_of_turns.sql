-- Reads a relation named turns.
SELECT transcript_id, block_idx, {{call}}, speaker, {{keyword_role}} AS speaker_role,
       clean_text, block_length
FROM ({{cleaned_turns}}) WHERE block_length >= 30
