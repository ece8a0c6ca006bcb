-- Reads a relation named blocks. Blank texts get no row.
WITH seen AS (
    SELECT row_id, unnest(list_append(words[1:256], '<bias>')) AS token
    FROM (SELECT row_id, {{words}} AS words FROM blocks) WHERE len(words) > 0
), sums AS (
    SELECT row_id, sum(w_negative) AS a, sum(w_neutral) AS b, sum(w_positive) AS c,
           greatest(a, b, c) AS top
    FROM seen JOIN classifier_weights USING (token) GROUP BY row_id
)
SELECT row_id, [a, b, c] AS logits,
       CASE top WHEN a THEN 'negative' WHEN b THEN 'neutral' ELSE 'positive' END AS predicted,
       1 / (exp(a - top) + exp(b - top) + exp(c - top)) AS confidence
FROM sums
