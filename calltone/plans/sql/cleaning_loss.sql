WITH turns AS ({{feed_turns}}), counted AS (
    SELECT *, len(regexp_extract_all(lower(text), '[a-z]+')) AS raw FROM ({{cleaned_turns}})
)
SELECT transcript_id, count(block_idx) AS turns,
       count(*) FILTER (block_length >= 30) AS kept_blocks,
       coalesce(sum(raw), 0)::BIGINT AS raw_tokens,
       coalesce(sum(raw - spoken_tokens), 0)::BIGINT AS boilerplate_tokens,
       coalesce(sum(spoken_tokens - block_length), 0)::BIGINT AS stop_tokens,
       coalesce(sum(block_length) FILTER (block_length < 30), 0)::BIGINT AS short_block_tokens,
       coalesce(sum(block_length) FILTER (block_length >= 30), 0)::BIGINT AS kept_tokens
FROM transcript_feed LEFT JOIN counted USING (transcript_id)
GROUP BY ALL
