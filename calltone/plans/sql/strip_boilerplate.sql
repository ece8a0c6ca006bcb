SELECT transcript_id, block_idx,
       regexp_replace(lower(text), '(forward[- ]looking statements|safe harbor)[^\n]*', ' ', 'g')
           AS text
FROM ({{feed_turns}})
