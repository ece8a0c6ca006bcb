WITH spoken AS MATERIALIZED (
    SELECT *, {{relabelling}} FROM (SELECT *, text AS clean_text FROM ({{extract_turns}}))
), asking AS MATERIALIZED (
    SELECT transcript_id, block_idx, if(linked_role = 'other', speaker_role_v2, linked_role) AS role,
           role = 'analyst' AS asks, role = 'management' AS manages
    FROM spoken JOIN ({{linked_speakers}}) USING (speaker)
), blocks AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM ({{speaker_blocks}})
), repaired AS (
    SELECT *, coalesce(block_idx >= qa_start_idx, false) AS in_qa
    FROM ({{facts_of_blocks}}) JOIN asking USING (transcript_id, block_idx)
    JOIN ({{qa_starts}}) USING (transcript_id)
)
SELECT {{call}}, count(*) AS total_blocks, count(*) FILTER (manages) AS management_blocks,
       count(*) FILTER (asks) AS analyst_blocks, count(*) FILTER (in_qa) AS qa_blocks,
       avg(vader) FILTER (manages) - avg(vader) FILTER (asks) AS vader_gap,
       avg(tone) FILTER (manages) - avg(tone) FILTER (asks) AS finbert_gap,
       avg(vader) FILTER (manages AND in_qa) - avg(vader) FILTER (manages AND NOT in_qa) AS vader_shift,
       avg(tone) FILTER (manages AND in_qa) - avg(tone) FILTER (manages AND NOT in_qa) AS finbert_shift
FROM repaired GROUP BY ALL
