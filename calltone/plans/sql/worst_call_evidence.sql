WITH worst AS (
    SELECT DISTINCT ON (symbol) {{call}}, finbert_mean FROM ({{call_tones}})
    ORDER BY round(finbert_mean, 9), blocks DESC, date, year, quarter, company_name
)
SELECT worst.*,
       row_number() OVER (PARTITION BY symbol ORDER BY tone, vader, row_id)::INT AS position,
       row_id, speaker, clean_text, finbert_sentiment, vader AS sentiment_vader
FROM worst JOIN ({{facts}}) USING ({{call}})
QUALIFY position <= 3
