SELECT *, finbert_qa - finbert_prepared AS finbert_shift
FROM (SELECT {{call}}, {{trace_id}} AS call_key,
             count(*) FILTER (NOT has_cue) AS prepared_blocks,
             count(*) FILTER (has_cue) AS qa_blocks,
             avg(tone) FILTER (NOT has_cue) AS finbert_prepared,
             avg(tone) FILTER (has_cue) AS finbert_qa
      FROM ({{facts}}) GROUP BY ALL)
WHERE finbert_prepared >= 0.5 AND finbert_qa <= 0
