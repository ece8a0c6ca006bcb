SELECT symbol, year,
       count(*) FILTER (NOT has_cue) AS prepared_blocks, count(*) FILTER (has_cue) AS qa_blocks,
       avg(vader) FILTER (NOT has_cue) AS vader_prepared, avg(vader) FILTER (has_cue) AS vader_qa,
       vader_qa - vader_prepared AS vader_shift,
       avg(tone) FILTER (NOT has_cue) AS finbert_prepared, avg(tone) FILTER (has_cue) AS finbert_qa,
       finbert_qa - finbert_prepared AS finbert_shift
FROM ({{facts}}) GROUP BY symbol, year
