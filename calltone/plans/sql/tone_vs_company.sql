SELECT {{call}}, blocks, finbert_mean AS net_tone, company_tone,
       net_tone - company_tone AS tone_delta
FROM ({{call_tones}})
JOIN (SELECT symbol, avg(tone) AS company_tone FROM ({{facts}}) GROUP BY ALL) USING (symbol)
