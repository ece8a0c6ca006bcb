-- Reads a relation named facts.
SELECT {{call}}, speaker_role_v2, section, count(*) AS blocks, avg(block_length) AS avg_block_len,
       avg(vader) AS vader_mean, median(vader) AS vader_median, {{label_measures}}
FROM facts GROUP BY ALL
