WITH blocks AS (FROM clean_blocks WHERE symbol IS NOT NULL), totals AS (
    SELECT symbol, token, count(*) AS occurrences, sum(value) AS contribution,
           round(contribution, 6) AS rounded
    FROM blocks JOIN ({{rated_words}}) USING (row_id) GROUP BY symbol, token
)
SELECT symbol, if(rounded > 0, 'positive', 'negative') AS direction,
       row_number() OVER (PARTITION BY symbol, rounded > 0 ORDER BY abs(rounded) DESC, token)::INT
           AS position,
       token, occurrences, contribution
FROM totals WHERE rounded != 0
QUALIFY position <= 5
