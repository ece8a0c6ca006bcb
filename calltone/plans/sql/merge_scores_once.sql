SELECT DISTINCT ON ({{block}}) * FROM ({{merge_scores}})
ORDER BY sentiment_vader NULLS LAST,
         finbert_sentiment IN ('negative', 'neutral', 'positive') DESC NULLS LAST,
         CASE WHEN NOT isnan(finbert_confidence) THEN finbert_confidence ELSE 0 END DESC,
         finbert_sentiment DESC NULLS LAST, finbert_confidence DESC NULLS LAST
