-- Reads a relation named blocks, and gives them both scores.
SELECT *, {{relabelling}}, {{scores}}
FROM blocks JOIN ({{lexicon_scores}}) USING (row_id) JOIN ({{classifier_scores}}) USING (row_id)
WHERE {{is_complete}}
