-- Reads a relation named turns.
SELECT turns.*, coalesce(lemmas, '') AS clean_text, coalesce(kept, 0)::INT AS block_length,
       coalesce(spoken, 0) AS spoken_tokens
FROM turns LEFT JOIN (
    SELECT transcript_id, block_idx, count(*) AS spoken, count(word) AS kept,
           string_agg(word, ' ' ORDER BY place) AS lemmas
    FROM (
        SELECT *, CASE WHEN length(token) >= 3 AND is_stop IS NOT TRUE
                       THEN coalesce(lemma, token) END AS word
        FROM (SELECT transcript_id, block_idx, unnest(tokens) AS token,
                     generate_subscripts(tokens, 1) AS place
              FROM (SELECT *, regexp_extract_all(regexp_replace(lower(text),
                        '(forward[- ]looking statements|safe harbor)[^\n]*', ' ', 'g'),
                        '[a-z]+') AS tokens
                    FROM turns))
        LEFT JOIN word_forms USING (token))
    GROUP BY ALL
) USING (transcript_id, block_idx)
