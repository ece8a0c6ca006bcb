WITH turns AS MATERIALIZED ({{extract_turns}}),
     blocks AS MATERIALIZED ({{blocks_of_turns}}),
     facts AS (SELECT *, {{relabelling}} FROM blocks WHERE {{is_complete}})
SELECT 'transcripts' AS stage, count(*) AS row_count, 7 AS column_count FROM transcripts
UNION ALL SELECT 'turns', count(*), 9 FROM turns
UNION ALL SELECT 'blocks', count(*), 11 FROM blocks
UNION ALL SELECT 'merged', coalesce(sum(copies * copies), 0)::BIGINT, 12
          FROM (SELECT count(*) AS copies FROM blocks GROUP BY {{block}})
UNION ALL SELECT 'call_metrics', count(DISTINCT ({{call}})), 15 FROM facts
UNION ALL SELECT 'role_metrics', count(DISTINCT ({{call}}, speaker_role)), 15 FROM facts
UNION ALL SELECT 'role_section_metrics', count(DISTINCT ({{call}}, speaker_role_v2, section)), 16
          FROM facts
