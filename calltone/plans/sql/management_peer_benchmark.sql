WITH companies AS (
    SELECT symbol, year, quarter, count(*) AS blocks, avg(tone) AS finbert_mean
    FROM ({{facts}}) WHERE speaker_role_v2 = 'management' GROUP BY ALL
)
SELECT c.*, count(p.symbol) AS peers, sum(p.finbert_mean * p.blocks) / sum(p.blocks) AS peer_mean,
       c.finbert_mean - peer_mean AS peer_delta,
       1 + count(*) FILTER (round(p.finbert_mean, 9) > round(c.finbert_mean, 9)) AS peer_rank
FROM companies c LEFT JOIN companies p
  ON p.year = c.year AND p.quarter = c.quarter AND p.symbol != c.symbol
GROUP BY c.symbol, c.year, c.quarter, c.blocks, c.finbert_mean
