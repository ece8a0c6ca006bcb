SELECT row_id, finbert_sentiment, tone AS finbert_score
FROM (SELECT *, {{scores}} FROM scored_blocks)
