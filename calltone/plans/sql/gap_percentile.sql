WITH gaps AS (
    SELECT {{call}}, vader_gap_mgmt_minus_analyst_v2 AS vader_gap,
           finbert_gap_mgmt_minus_analyst_v2 AS finbert_gap
    FROM ({{call_metrics_v2}}) WHERE finbert_gap IS NOT NULL
)
SELECT *, floor(100 * finbert_percentile + 0.5 + 1e-10)::INT || 'th%' AS percentile_label
FROM (SELECT *, cume_dist() OVER (ORDER BY round(vader_gap, 9)) AS vader_percentile,
             cume_dist() OVER (ORDER BY round(finbert_gap, 9)) AS finbert_percentile
      FROM gaps)
