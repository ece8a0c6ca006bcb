WITH turns AS ({{feed_turns}})
SELECT transcript_id, block_idx, clean_text, block_length FROM ({{cleaned_turns}})
