SELECT symbol, year, quarter, speaker_role_v2, count(*) AS blocks, avg(vader) AS vader_mean,
       avg(tone) AS finbert_mean, finbert_mean - vader_mean AS difference,
       sign(round(vader_mean, 9)) * sign(round(finbert_mean, 9)) < 0 AS disagrees
FROM ({{facts}}) GROUP BY symbol, year, quarter, speaker_role_v2
