WITH calls AS (SELECT * EXCLUDE (call_key, blocks) FROM ({{call_tones}})), compared AS (
    SELECT c.*, count(*) AS history_calls, avg(h.finbert_mean) AS history_mean,
           stddev_samp(h.finbert_mean) AS history_sd
    FROM calls c JOIN calls h
      ON h.symbol = c.symbol AND (c.year - h.year) * 4 + c.quarter - h.quarter BETWEEN 1 AND 8
    GROUP BY ALL
)
SELECT *, (finbert_mean - history_mean) / history_sd AS z_score FROM compared
WHERE history_calls >= 4 AND round(history_sd, 6) > 0 AND round(z_score, 6) <= -2
