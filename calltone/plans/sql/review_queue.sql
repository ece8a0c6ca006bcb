WITH worst AS (
    SELECT DISTINCT ON (symbol, year, quarter) symbol, year, quarter, call_key AS worst_call_key,
           finbert_mean AS worst_finbert_mean
    FROM ({{call_tones}}) ORDER BY round(finbert_mean, 9), blocks DESC, call_key
)
SELECT row_number() OVER (ORDER BY abs(round(finbert_qoq, 9)) DESC, symbol, year, quarter)::INT
           AS position,
       symbol, year, quarter, blocks, finbert_qoq, worst_call_key, worst_finbert_mean
FROM ({{qoq_momentum}}) JOIN worst USING (symbol, year, quarter)
WHERE finbert_qoq IS NOT NULL AND blocks >= 10
QUALIFY position <= 20
