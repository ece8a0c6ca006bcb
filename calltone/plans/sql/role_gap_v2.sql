SELECT {{call}}, vader_gap_mgmt_minus_analyst_v2, finbert_gap_mgmt_minus_analyst_v2
FROM ({{call_metrics_v2}})
