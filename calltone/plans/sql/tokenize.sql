SELECT transcript_id, block_idx, regexp_extract_all(lower(text), '[a-z]+') AS tokens
FROM ({{feed_turns}})
