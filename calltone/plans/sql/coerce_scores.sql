SELECT row_id, vader AS sentiment_vader, confidence AS finbert_confidence
FROM (SELECT row_id, {{scores}} FROM scored_blocks)
