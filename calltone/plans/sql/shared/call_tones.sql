SELECT {{call}}, {{trace_id}} AS call_key, count(*) AS blocks, avg(tone) AS finbert_mean
FROM ({{facts}}) GROUP BY ALL
