SELECT selected.*, total_blocks, vader_mean, finbert_mean
FROM (SELECT selection_id, {{call}}, count(*) AS selected_blocks
      FROM ({{selected_facts}}) GROUP BY ALL) selected
JOIN ({{call_metrics_v2}}) USING ({{call}})
