WITH quarters AS (
    SELECT symbol, year, quarter, count(*) AS blocks, avg(vader) AS vader_mean,
           avg(tone) AS finbert_mean
    FROM ({{facts}}) GROUP BY ALL
)
SELECT q.*, q.vader_mean - p.vader_mean AS vader_qoq, q.finbert_mean - p.finbert_mean AS finbert_qoq
FROM quarters q LEFT JOIN quarters p
  ON p.symbol = q.symbol AND p.year * 4 + p.quarter + 1 = q.year * 4 + q.quarter
