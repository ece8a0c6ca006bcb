-- Reads a relation named facts.
SELECT {{call}}, count(clean_text) AS total_blocks, avg(block_length) AS avg_block_len,
       avg(vader) AS vader_mean, {{label_measures}},
       avg(vader) FILTER (speaker_role = 'management')
           - avg(vader) FILTER (speaker_role = 'analyst') AS vader_gap_mgmt_minus_analyst,
       avg(tone) FILTER (speaker_role = 'management')
           - avg(tone) FILTER (speaker_role = 'analyst') AS finbert_gap_mgmt_minus_analyst
FROM facts GROUP BY ALL
