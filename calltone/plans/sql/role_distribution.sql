SELECT speaker_role_v2, count(*) AS blocks,
       row_number() OVER (ORDER BY count(*) DESC, speaker_role_v2)::INT AS position
FROM ({{relabel_roles}}) GROUP BY speaker_role_v2
