WITH norms AS (
    SELECT symbol, avg(pos) AS usual_pos, avg(neu) AS usual_neu, avg(neg) AS usual_neg
    FROM ({{facts}}) GROUP BY ALL
)
SELECT selection_id, count(row_id) AS blocks, avg(pos) AS pos_share, avg(neu) AS neu_share,
       avg(neg) AS neg_share, avg(tone) AS net_tone, avg(pos - usual_pos) AS pos_delta,
       avg(neu - usual_neu) AS neu_delta, avg(neg - usual_neg) AS neg_delta,
       pos_delta - neg_delta AS tone_delta
FROM report_selections LEFT JOIN ({{selected_facts}}) USING (selection_id)
LEFT JOIN norms USING (symbol)
GROUP BY selection_id
