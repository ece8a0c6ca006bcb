WITH blocks AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM ({{speaker_blocks_nested}})
    WHERE transcript_id IN (SELECT transcript_id FROM ({{ingest_transcripts}}))
), facts AS ({{facts_of_blocks}})
{{role_section_table}}
