SELECT *, blocks / sum(blocks) OVER (PARTITION BY speaker_role) AS share
FROM (SELECT coalesce(speaker_role, '(none)') AS speaker_role, speaker_role_v2,
             count(*) AS blocks, count(DISTINCT speaker) AS speakers
      FROM (SELECT *, {{relabelling}} FROM scored_blocks) GROUP BY 1, 2)
