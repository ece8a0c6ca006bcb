-- Reads a relation named blocks.
SELECT row_id, coalesce(round(sum(value) / sqrt(sum(value) ** 2 + 15), 4), 0) AS sentiment_vader
FROM blocks LEFT JOIN ({{rated_words}}) USING (row_id) GROUP BY row_id
