SELECT speaker, {{keyword_role}} AS speaker_role, count(*) AS turns
FROM ({{feed_turns}}) GROUP BY speaker
