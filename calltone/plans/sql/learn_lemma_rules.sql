WITH tokens AS (
    SELECT token, count(*) AS occurrences, lemma
    FROM (SELECT unnest(regexp_extract_all(regexp_replace(lower(text),
              '(forward[- ]looking statements|safe harbor)[^\n]*', ' ', 'g'), '[a-z]+')) AS token
          FROM ({{feed_turns}}))
    LEFT JOIN word_forms USING (token) WHERE length(token) >= 3 AND is_stop IS NOT TRUE GROUP BY ALL
), examples AS (
    SELECT *, len([n FOR n IN generate_series(1, length(token)) IF left(token, n) = left(lemma, n)]) AS shared
    FROM (SELECT token, lemma FROM word_forms
          UNION SELECT lemma, lemma FROM word_forms WHERE lemma NOT IN (SELECT token FROM word_forms))
), votes AS (
    SELECT token AS voter, length(token) - shared AS dropped, substr(lemma, shared + 1) AS appended,
           unnest([right(token, n) FOR n IN generate_series(greatest(length(token) - shared, 1), length(token))])
               AS ending
    FROM examples
), endings AS (
    SELECT token, unnest([right(token, n) FOR n IN generate_series(1, length(token))]) AS ending FROM tokens
), guesses AS (
    SELECT token, nullif(left(token, length(token) - dropped) || appended, '') AS guess
    FROM endings JOIN votes USING (ending) WHERE voter != token GROUP BY token, ending, dropped, appended
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(ending) DESC, count(*) DESC, dropped, appended) = 1
)
SELECT token, occurrences, lemma IS NOT NULL AS is_listed, coalesce(guess, token) AS guessed_lemma,
       coalesce(lemma, guess, token) AS lemma
FROM tokens LEFT JOIN guesses USING (token)
