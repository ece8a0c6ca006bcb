SELECT {{call}}, vader_gap_mgmt_minus_analyst, finbert_gap_mgmt_minus_analyst
FROM ({{call_metrics}})
