-- Reads a relation named facts.
SELECT calls.*, m.vader - a.vader AS vader_gap_mgmt_minus_analyst_v2,
       m.tone - a.tone AS finbert_gap_mgmt_minus_analyst_v2
FROM (SELECT {{call}}, count(*) AS total_blocks, avg(block_length) AS avg_block_len,
             avg(vader) AS vader_mean, {{label_measures}}
      FROM facts GROUP BY ALL) calls
LEFT JOIN (FROM ({{role_levels}}) WHERE speaker_role_v2 = 'management') m USING ({{call}})
LEFT JOIN (FROM ({{role_levels}}) WHERE speaker_role_v2 = 'analyst') a USING ({{call}})
