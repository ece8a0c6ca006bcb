SELECT row_id, speaker, is_operator FROM (SELECT *, {{relabelling}} FROM scored_blocks)
