WITH blocks AS (SELECT * REPLACE (coalesce(clean_text, '') AS clean_text) FROM clean_blocks)
SELECT * FROM blocks JOIN ({{lexicon_scores}}) USING (row_id)
