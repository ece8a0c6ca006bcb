WITH toned AS (
    SELECT *, ['negative', 'neutral', 'positive'][2 + sign(sum(tone) OVER (PARTITION BY {{call}}))::INT] AS own
    FROM ({{facts}})
), viewed AS MATERIALIZED (
    SELECT selection_id, unnest([own, 'all']) AS bucket, toned.*,
           (coalesce(len(pick_years), 0) = 0 OR list_contains(pick_years, year))
           AND (coalesce(len(pick_quarters), 0) = 0 OR list_contains(pick_quarters, quarter)) AS shown
    FROM toned JOIN report_selections
      ON (coalesce(len(pick_symbols), 0) = 0 OR list_contains(pick_symbols, symbol))
     AND (coalesce(len(pick_sections), 0) = 0 OR list_contains(pick_sections, section))
     AND (coalesce(len(pick_roles), 0) = 0 OR list_contains(pick_roles, speaker_role_v2))
), figures AS (
    SELECT selection_id, bucket, chart, item, rival, {{headline}},
           avg(pos) AS pos_share, avg(neu) AS neu_share, avg(neg) AS neg_share
    FROM (
        SELECT *, unnest(['trend', 'role', 'section']) AS chart,
               unnest([year || 'Q' || quarter, speaker_role_v2, section]) AS item,
               unnest([(year * 4 + quarter - 1)::TEXT, 'all', (NOT has_cue)::TEXT]) AS rival
        FROM viewed WHERE shown)
    GROUP BY ALL
), rivals AS (
    SELECT selection_id, bucket, rival, avg(vader) AS vader, avg(tone) AS tone
    FROM (SELECT *, unnest([(year * 4 + quarter)::TEXT, if(shown, 'all', NULL), if(shown, has_cue::TEXT, NULL)]) AS rival
          FROM viewed)
    GROUP BY ALL
)
SELECT figures.* EXCLUDE (rival), vader_mean - vader AS vader_delta, finbert_mean - tone AS finbert_delta
FROM figures LEFT JOIN rivals USING (selection_id, bucket, rival)
