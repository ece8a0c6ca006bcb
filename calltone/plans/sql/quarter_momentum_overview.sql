WITH quarters AS (
    SELECT *, {{badge}} AS badge
    FROM (SELECT year, quarter, {{headline}}, avg(pos) AS pos_share, avg(neu) AS neu_share,
                 avg(neg) AS neg_share
          FROM ({{facts}}) GROUP BY ALL)
), extremes AS (
    SELECT year, quarter, max(call_key) FILTER (kind = 'best') AS best_call_key,
           max(call_key) FILTER (kind = 'worst') AS worst_call_key
    FROM ({{call_extremes}}) GROUP BY ALL
)
SELECT q.year, q.quarter, q.calls, q.blocks, q.vader_mean - p.vader_mean AS vader_qoq,
       q.finbert_mean - p.finbert_mean AS finbert_qoq, q.pos_share, q.neu_share, q.neg_share,
       best_call_key, worst_call_key, q.badge
FROM quarters q JOIN extremes USING (year, quarter)
LEFT JOIN quarters p ON p.year * 4 + p.quarter + 1 = q.year * 4 + q.quarter
