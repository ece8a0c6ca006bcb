SELECT row_id, speaker, is_management FROM (SELECT *, {{relabelling}} FROM scored_blocks)
