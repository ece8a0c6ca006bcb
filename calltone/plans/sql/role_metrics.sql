SELECT {{call}}, speaker_role, count(clean_text) AS blocks, avg(block_length) AS avg_block_len,
       avg(vader) AS vader_mean, median(vader) AS vader_median, {{label_measures}}
FROM ({{facts}}) WHERE speaker_role IS NOT NULL GROUP BY ALL
