WITH labels(label) AS (VALUES ('negative'), ('neutral'), ('positive')), readings AS (
    SELECT a.label AS negative_means, b.label AS neutral_means, c.label AS positive_means
    FROM labels a JOIN labels b ON a.label != b.label
    JOIN labels c ON c.label NOT IN (a.label, b.label)
), used AS (
    SELECT finbert_sentiment,
           CASE WHEN sentiment_vader >= 0.05 THEN 'positive'
                WHEN sentiment_vader <= -0.05 THEN 'negative' ELSE 'neutral' END AS lexicon_class
    FROM scored_blocks WHERE finbert_sentiment IN (FROM labels) AND NOT isnan(sentiment_vader)
), counted AS (
    SELECT readings.*, count(lexicon_class) AS blocks,
           count(*) FILTER (lexicon_class = CASE finbert_sentiment
               WHEN 'negative' THEN negative_means WHEN 'neutral' THEN neutral_means
               ELSE positive_means END) AS agreeing_blocks
    FROM readings LEFT JOIN used ON true GROUP BY ALL
)
SELECT *, agreeing_blocks / nullif(blocks, 0) AS agreement,
       agreeing_blocks = max(agreeing_blocks) OVER () AS is_best
FROM counted
