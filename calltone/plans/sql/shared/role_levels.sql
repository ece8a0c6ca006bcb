-- Reads a relation named facts: each role's plain average of its section means.
SELECT {{call}}, speaker_role_v2, avg(vader) AS vader, avg(tone) AS tone
FROM (SELECT {{call}}, speaker_role_v2, section, avg(vader) AS vader, avg(tone) AS tone
      FROM facts GROUP BY ALL)
GROUP BY ALL
