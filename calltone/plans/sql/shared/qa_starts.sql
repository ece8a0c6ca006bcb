-- Reads a relation named asking, with transcript_id, block_idx and asks, and counts both runs of every cut.
WITH runs AS (
    SELECT transcript_id, cut.block_idx AS start, turn.block_idx >= cut.block_idx AS is_later,
           count(*) AS n, count_if(turn.asks) AS a
    FROM asking cut JOIN asking turn USING (transcript_id) GROUP BY ALL
), cuts AS (
    SELECT transcript_id, start, sum(a) > 0 AS anyone_asks,
           max(a / n) FILTER (is_later) > max(a / n) FILTER (NOT is_later) AS is_eligible,
           round(sum(a * ln(greatest(a, 1) / n) + (n - a) * ln(greatest(n - a, 1) / n)), 9) AS fit
    FROM runs GROUP BY ALL
)
SELECT transcript_id, coalesce(first(start ORDER BY fit DESC, start) FILTER (is_eligible),
                               min(start) FILTER (anyone_asks)) AS qa_start_idx
FROM cuts GROUP BY ALL
