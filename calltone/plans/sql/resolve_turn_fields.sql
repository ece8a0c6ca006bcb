SELECT transcript_id, block_idx, speaker, text FROM ({{feed_objects}})
