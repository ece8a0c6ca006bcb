SELECT {{call}}, vader_gap_mgmt_minus_analyst, finbert_gap_mgmt_minus_analyst,
       vader_gap_mgmt_minus_analyst_v2, finbert_gap_mgmt_minus_analyst_v2
FROM ({{call_metrics}}) JOIN ({{call_metrics_v2}}) USING ({{call}})
