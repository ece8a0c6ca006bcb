SELECT year, quarter, speaker_role_v2, count(*) AS blocks, median(vader) AS vader_median
FROM ({{facts}}) GROUP BY ALL
