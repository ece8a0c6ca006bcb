WITH turns AS ({{feed_turns}}),
     blocks AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{cleaned_turns}})),
     spoken AS MATERIALIZED (
         SELECT *, min(block_idx) FILTER (role_raw IN ('analyst', 'operator')) OVER (
                       PARTITION BY transcript_id ORDER BY block_idx
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
         FROM blocks JOIN ({{lexicon_scores}}) USING (row_id)
         JOIN ({{label_sections_raw_text}}) USING (transcript_id, block_idx)
     )
SELECT q.transcript_id, q.block_idx, q.speaker AS analyst, q.sentiment_vader AS question_tone,
       count(a.row_id) AS answer_turns, coalesce(sum(a.block_length), 0)::BIGINT AS answer_words,
       avg(a.sentiment_vader) AS answer_tone, answer_tone - question_tone AS tone_gap,
       coalesce(question_tone < 0 AND round(answer_tone, 9) > 0, false) AS defended
FROM (FROM spoken WHERE role_raw = 'analyst') q LEFT JOIN (FROM spoken WHERE role_raw = 'management') a
  ON a.transcript_id = q.transcript_id AND a.block_idx > q.block_idx
 AND a.closed_at IS NOT DISTINCT FROM q.closed_at
GROUP BY 1, 2, 3, 4
