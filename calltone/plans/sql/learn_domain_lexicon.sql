WITH polar AS (
    SELECT row_id, finbert_sentiment = 'positive' AS is_positive, {{words}} AS words
    FROM scored_blocks WHERE finbert_sentiment IN ('positive', 'negative')
), counts AS (
    SELECT word, count(DISTINCT row_id) FILTER (is_positive) AS positive_blocks,
           count(DISTINCT row_id) FILTER (NOT is_positive) AS negative_blocks
    FROM (SELECT row_id, is_positive, unnest(words) AS word FROM polar) GROUP BY ALL
)
SELECT counts.*,
       ln((positive_blocks + 1) / (SELECT count(*) + 2 FROM polar WHERE is_positive))
           - ln((negative_blocks + 1) / (SELECT count(*) + 2 FROM polar WHERE NOT is_positive))
           AS log_ratio,
       valence AS lexicon_valence
FROM counts LEFT JOIN tone_lexicon ON token = word AND kind = 'word'
WHERE positive_blocks + negative_blocks >= 20
