SELECT {{call}}, call_key, count(*) OVER (PARTITION BY call_key) AS calls_with_key
FROM ({{call_tones}})
