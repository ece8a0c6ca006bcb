SELECT file_id, symbol, company_name, TRY_CAST(year AS INT) AS year,
       TRY_CAST(quarter AS INT) AS quarter, TRY_CAST(date AS TIMESTAMP) AS date, speaker,
       speaker_role, coalesce(clean_text, '') AS clean_text,
       TRY_CAST(block_length AS INT) AS block_length,
       coalesce(sentiment_vader, 0) AS sentiment_vader, finbert_sentiment,
       coalesce(finbert_confidence, 0) AS finbert_confidence,
       CASE finbert_sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1
                              ELSE 0 END AS finbert_score
FROM ({{csv_records}}) WHERE accepted
