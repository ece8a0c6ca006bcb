WITH blocks AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({{speaker_blocks}})),
     scored_blocks AS MATERIALIZED (
         FROM blocks JOIN ({{lexicon_scores}}) USING (row_id) JOIN ({{classifier_scores}}) USING (row_id)
     )
SELECT h.symbol, h.year, h.quarter, h.calls, h.blocks, h.vader_mean, h.finbert_mean, h.finbert_avg_conf,
       vader_qoq, m.finbert_qoq, pos_delta, neu_delta, neg_delta, vader_gap, finbert_gap,
       vader_shift, finbert_shift, best_call_key, e.worst_call_key, badge, position AS review_position
FROM (
    SELECT *, {{badge}} AS badge FROM (
        SELECT symbol, year, quarter, {{headline}}, {{pooled_gaps}},
               avg(vader) FILTER (has_cue) - avg(vader) FILTER (NOT has_cue) AS vader_shift,
               avg(tone) FILTER (has_cue) - avg(tone) FILTER (NOT has_cue) AS finbert_shift
        FROM ({{facts}}) GROUP BY ALL)
) h
JOIN ({{qoq_momentum}}) m USING (symbol, year, quarter)
JOIN ({{mix_vs_baseline}}) USING (symbol, year, quarter)
JOIN (
    SELECT symbol, year, quarter,
           first(call_key ORDER BY round(finbert_mean, 9) DESC, blocks DESC, call_key) AS best_call_key,
           first(call_key ORDER BY round(finbert_mean, 9), blocks DESC, call_key) AS worst_call_key
    FROM ({{call_tones}}) GROUP BY ALL
) e USING (symbol, year, quarter)
LEFT JOIN ({{review_queue}}) USING (symbol, year, quarter)
