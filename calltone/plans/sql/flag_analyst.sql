SELECT row_id, speaker, is_analyst FROM (SELECT *, {{relabelling}} FROM scored_blocks)
