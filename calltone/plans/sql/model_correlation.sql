SELECT symbol, count(*) AS blocks,
       CASE WHEN count(DISTINCT vader) > 1 AND count(DISTINCT tone) > 1
            THEN corr(vader, tone) END AS correlation,
       avg((vader * tone < 0)::INT) AS opposed_share
FROM ({{facts}}) GROUP BY ALL
