WITH word_forms AS (SELECT token, lemma, false AS is_stop FROM main.word_forms)
SELECT * FROM ({{clean_turn_text}})
