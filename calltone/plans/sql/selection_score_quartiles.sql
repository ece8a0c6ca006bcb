SELECT selection_id, coalesce(blocks, 0) AS blocks, vader_q1, vader_median, vader_q3
FROM report_selections
LEFT JOIN (
    SELECT selection_id, count(*) AS blocks, quantile_cont(vader, 0.25) AS vader_q1,
           median(vader) AS vader_median, quantile_cont(vader, 0.75) AS vader_q3
    FROM ({{selected_facts}}) GROUP BY ALL
) USING (selection_id)
