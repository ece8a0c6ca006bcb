SELECT * EXCLUDE (has_cue) FROM (SELECT row_id, {{relabelling}} FROM scored_blocks)
