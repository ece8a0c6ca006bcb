WITH panels AS (
    SELECT selection_id, count(row_id) AS blocks, {{pooled_gaps}},
           avg(confidence) AS finbert_avg_conf
    FROM report_selections LEFT JOIN ({{facts}}) ON {{passes_but_for_role}}
    GROUP BY ALL
), calls AS MATERIALIZED ({{call_metrics_v2}})
SELECT selection_id, blocks, vader_gap, finbert_gap,
       (SELECT avg((round(finbert_gap_mgmt_minus_analyst_v2, 9) <= round(finbert_gap, 9))::INT)
        FROM calls) AS finbert_percentile,
       {{badge}} AS badge
FROM panels
