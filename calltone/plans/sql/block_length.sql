SELECT row_id, block_length, len({{words}})::INT AS words FROM clean_blocks
