SELECT year, quarter, count(*) AS calls, count(a) AS with_gap_v1, count(b) AS with_gap_v2,
       count(a + b) AS with_both, count(*) FILTER (sign(a) * sign(b) < 0) AS opposite_signs
FROM (SELECT year, quarter, round(vader_gap_mgmt_minus_analyst, 9) AS a,
             round(vader_gap_mgmt_minus_analyst_v2, 9) AS b
      FROM ({{call_metrics}}) JOIN ({{call_metrics_v2}}) USING ({{call}}))
GROUP BY ALL
