-- Select-list items: a scored block's figures, with null and NaN as 0.
CASE WHEN NOT isnan(sentiment_vader) THEN sentiment_vader ELSE 0 END AS vader,
CASE WHEN NOT isnan(finbert_confidence) THEN finbert_confidence ELSE 0 END AS confidence,
(finbert_sentiment IS NOT DISTINCT FROM 'positive')::INT AS pos,
(finbert_sentiment IS NOT DISTINCT FROM 'neutral')::INT AS neu,
(finbert_sentiment IS NOT DISTINCT FROM 'negative')::INT AS neg,
pos - neg AS tone
