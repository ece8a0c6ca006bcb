SELECT len({{words}}) = 0 AS is_blank, finbert_sentiment, count(*) AS blocks,
       avg(sentiment_vader) AS vader_mean, avg(finbert_confidence) AS finbert_avg_conf
FROM ({{both_scores}}) GROUP BY ALL
