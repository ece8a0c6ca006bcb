SELECT year, quarter, section, bucket, count(*) FILTER (finbert_sentiment = bucket) AS blocks,
       blocks / count(*) AS share
FROM (SELECT *, unnest(['positive', 'neutral', 'negative']) AS bucket FROM ({{facts}}))
GROUP BY year, quarter, section, bucket
