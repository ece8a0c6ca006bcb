SELECT row_id, coalesce(clean_text, '') AS clean_text FROM clean_blocks
