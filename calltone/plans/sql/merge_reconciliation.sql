WITH copies AS (
    SELECT {{block}}, count(*) FILTER (is_lexicon) AS m, count(*) FILTER (NOT is_lexicon) AS n
    FROM (SELECT {{block}}, true AS is_lexicon FROM lexicon_scored
          UNION ALL SELECT {{block}}, false FROM classifier_scored)
    GROUP BY ALL
)
SELECT {{call}}, sum(m)::BIGINT AS lexicon_rows, sum(n)::BIGINT AS classifier_rows,
       sum(if(n = 0, m, 0))::BIGINT AS lexicon_only_rows,
       sum(if(m = 0, n, 0))::BIGINT AS classifier_only_rows,
       count(*) FILTER (m * n > 0) AS matched_blocks, sum(m * n)::BIGINT AS merged_rows
FROM copies GROUP BY ALL
