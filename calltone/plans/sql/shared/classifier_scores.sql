-- Reads a relation named blocks.
SELECT row_id, coalesce(predicted, 'neutral') AS finbert_sentiment,
       coalesce(confidence, 0) AS finbert_confidence
FROM blocks LEFT JOIN ({{logits}}) USING (row_id)
