SELECT {{call}}, count(*) AS blocks, avg(pos) AS finbert_pos, avg(neu) AS finbert_neu,
       avg(neg) AS finbert_neg
FROM ({{facts}}) GROUP BY ALL
