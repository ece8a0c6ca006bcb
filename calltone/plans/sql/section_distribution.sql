SELECT section, count(*) AS blocks,
       row_number() OVER (ORDER BY count(*) DESC, section)::INT AS position
FROM ({{relabel_roles}}) GROUP BY section
