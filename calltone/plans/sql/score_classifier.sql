WITH blocks AS (FROM clean_blocks)
SELECT * FROM blocks JOIN ({{classifier_scores}}) USING (row_id)
