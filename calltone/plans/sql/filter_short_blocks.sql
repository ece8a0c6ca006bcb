SELECT * FROM ({{clean_turn_text}}) WHERE block_length >= 30
