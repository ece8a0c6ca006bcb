{{call}}, speaker, speaker_role, clean_text, block_length
