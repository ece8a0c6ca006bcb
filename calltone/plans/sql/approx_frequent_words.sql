SELECT finbert_sentiment, word, count(*) AS occurrences,
       sum(count(*)) OVER (PARTITION BY finbert_sentiment)::BIGINT AS label_words
FROM (SELECT finbert_sentiment, unnest({{words}}) AS word FROM scored_blocks
      WHERE finbert_sentiment IN ('negative', 'neutral', 'positive'))
GROUP BY finbert_sentiment, word
QUALIFY 500 * occurrences >= label_words
