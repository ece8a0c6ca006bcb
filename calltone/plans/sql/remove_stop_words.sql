WITH word_forms AS (SELECT token, token AS lemma, is_stop FROM main.word_forms)
SELECT * FROM ({{clean_turn_text}})
