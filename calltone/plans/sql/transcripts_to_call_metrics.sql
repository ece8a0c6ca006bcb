WITH blocks AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{speaker_blocks}})),
     facts AS MATERIALIZED ({{facts_of_blocks}})
SELECT calls.*, vader_gap_mgmt_minus_analyst_v2, finbert_gap_mgmt_minus_analyst_v2
FROM ({{call_table}}) calls JOIN ({{relabelled_call_table}}) USING ({{call}})
