SELECT symbol, year, quarter, count(*) AS blocks, avg(pos) AS pos_share, avg(neu) AS neu_share,
       avg(neg) AS neg_share, avg(pos - usual_pos) AS pos_delta, avg(neu - usual_neu) AS neu_delta,
       avg(neg - usual_neg) AS neg_delta
FROM (SELECT *, avg(pos) OVER company AS usual_pos, avg(neu) OVER company AS usual_neu,
             avg(neg) OVER company AS usual_neg
      FROM ({{facts}}) WINDOW company AS (PARTITION BY symbol))
GROUP BY ALL
