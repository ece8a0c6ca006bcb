SELECT selection_id, coalesce(calls, 0) AS calls, coalesce(blocks, 0) AS blocks, vader_mean,
       finbert_mean, finbert_avg_conf
FROM report_selections
LEFT JOIN (SELECT selection_id, {{headline}} FROM ({{selected_facts}}) GROUP BY ALL)
    USING (selection_id)
