WITH asking AS MATERIALIZED (
    SELECT transcript_id, block_idx, speaker_role_v2 = 'analyst' AS asks, has_cue
    FROM (SELECT *, {{relabelling}} FROM (SELECT *, text AS clean_text FROM ({{feed_turns}})))
)
SELECT transcript_id, count(block_idx) AS turns, qa_start_idx,
       count(*) FILTER (block_idx >= qa_start_idx) AS qa_turns,
       count(*) FILTER (block_idx >= qa_start_idx AND NOT has_cue) AS recovered_turns
FROM transcript_feed LEFT JOIN asking USING (transcript_id) LEFT JOIN ({{qa_starts}}) USING (transcript_id)
GROUP BY ALL
