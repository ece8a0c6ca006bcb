WITH facts AS ({{facts}})
SELECT {{call}},
       max(vader) FILTER (speaker_role_v2 = 'analyst') AS vader_mean__analyst,
       max(vader) FILTER (speaker_role_v2 = 'management') AS vader_mean__management,
       max(vader) FILTER (speaker_role_v2 = 'operator') AS vader_mean__operator,
       max(vader) FILTER (speaker_role_v2 = 'other') AS vader_mean__other,
       max(tone) FILTER (speaker_role_v2 = 'analyst') AS finbert_mean__analyst,
       max(tone) FILTER (speaker_role_v2 = 'management') AS finbert_mean__management,
       max(tone) FILTER (speaker_role_v2 = 'operator') AS finbert_mean__operator,
       max(tone) FILTER (speaker_role_v2 = 'other') AS finbert_mean__other
FROM ({{role_levels}}) GROUP BY ALL
