-- Reads a relation named blocks: each occurrence of a rated word, with its value in context.
WITH placed AS (
    SELECT row_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT row_id, {{words}} AS words FROM blocks)
), listed AS (
    SELECT *, lag({kind: kind, valence: valence}, 1) OVER earlier AS one,
              lag({kind: kind, valence: valence}, 2) OVER earlier AS two,
              lag({kind: kind, valence: valence}, 3) OVER earlier AS three
    FROM placed LEFT JOIN tone_lexicon USING (token)
    WINDOW earlier AS (PARTITION BY row_id ORDER BY place)
)
SELECT row_id, token,
       CASE one.kind WHEN 'booster' THEN valence + if(valence < 0, -1, 1) * one.valence
                     WHEN 'negator' THEN valence * one.valence ELSE valence END AS v1,
       CASE two.kind WHEN 'booster' THEN v1 + if(v1 < 0, -0.95, 0.95) * two.valence
                     WHEN 'negator' THEN v1 * two.valence ELSE v1 END AS v2,
       CASE three.kind WHEN 'booster' THEN v2 + if(v2 < 0, -0.9, 0.9) * three.valence
                       WHEN 'negator' THEN v2 * three.valence ELSE v2 END AS value
FROM listed WHERE kind = 'word'
