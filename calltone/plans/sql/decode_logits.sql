WITH blocks AS (FROM clean_blocks)
SELECT row_id, logits, predicted, confidence FROM blocks LEFT JOIN ({{logits}}) USING (row_id)
