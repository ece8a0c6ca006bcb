WITH turns AS ({{feed_turns}})
SELECT transcript_id, block_idx, raw.speaker_role_v2 AS role_raw, raw.section AS section_raw,
       clean.speaker_role_v2 AS role_clean, clean.section AS section_clean,
       (role_raw, section_raw) != (role_clean, section_clean) AS differs
FROM (SELECT *, {{relabelling}} FROM (SELECT *, text AS clean_text FROM turns)) raw
JOIN (SELECT *, {{relabelling}} FROM ({{cleaned_turns}})) clean USING (transcript_id, block_idx)
