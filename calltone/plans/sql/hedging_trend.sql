WITH quarters AS (
    SELECT symbol, year, quarter, sum(len(said))::BIGINT AS words,
           sum(len(list_filter(said, lambda word: word IN (
               'possibly', 'probably', 'roughly', 'approximately', 'maybe', 'likely',
               'potentially', 'uncertain', 'unclear', 'depend'))))::BIGINT AS hedge_words,
           1000 * hedge_words / nullif(words, 0) AS hedges_per_1000
    FROM (SELECT *, {{words}} AS said FROM ({{facts}}) WHERE speaker_role_v2 = 'management')
    GROUP BY symbol, year, quarter
)
SELECT q.*, q.hedges_per_1000 - p.hedges_per_1000 AS hedges_qoq
FROM quarters q LEFT JOIN quarters p
  ON p.symbol = q.symbol AND p.year * 4 + p.quarter + 1 = q.year * 4 + q.quarter
