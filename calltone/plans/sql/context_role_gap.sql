SELECT symbol, year, count(*) FILTER (speaker_role_v2 = 'management') AS management_blocks,
       count(*) FILTER (speaker_role_v2 = 'analyst') AS analyst_blocks, {{pooled_gaps}}
FROM ({{facts}}) GROUP BY ALL
