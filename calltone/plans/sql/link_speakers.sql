WITH spoken AS (FROM scored_blocks)
FROM ({{linked_speakers}})
