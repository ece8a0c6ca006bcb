SELECT symbol, year, quarter, speaker_role_v2, count(*) AS blocks, avg(vader) AS vader_mean,
       avg(tone) AS finbert_mean, avg(vader - all_vader) AS vader_delta,
       avg(tone - all_tone) AS finbert_delta
FROM (SELECT *, avg(vader) OVER context AS all_vader, avg(tone) OVER context AS all_tone
      FROM ({{facts}}) WINDOW context AS (PARTITION BY symbol, year, quarter))
GROUP BY ALL
