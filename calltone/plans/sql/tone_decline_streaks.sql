WITH quarters AS (
    -- The quarter after a hole has no change, so every break is a row that does not decline.
    SELECT *, coalesce(round(finbert_qoq, 9) < 0, false) AS declines,
           count(*) FILTER (NOT declines)
               OVER (PARTITION BY symbol ORDER BY year, quarter) AS breaks
    FROM ({{qoq_momentum}})
)
SELECT symbol, min(year) AS first_year, first(quarter ORDER BY year, quarter) AS first_quarter,
       max(year) AS last_year, last(quarter ORDER BY year, quarter) AS last_quarter,
       count(*)::INT AS quarters, sum(finbert_qoq) AS total_change
FROM quarters WHERE declines GROUP BY symbol, breaks HAVING count(*) >= 2
