SELECT transcript_id, block_idx,
       regexp_replace(lower(text), '[^a-z\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g') AS text
FROM ({{feed_turns}})
