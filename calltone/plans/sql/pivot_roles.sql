SELECT {{call}},
       avg(vader) FILTER (speaker_role = 'analyst') AS vader_mean__analyst,
       avg(vader) FILTER (speaker_role = 'management') AS vader_mean__management,
       avg(vader) FILTER (speaker_role = 'operator') AS vader_mean__operator,
       avg(vader) FILTER (speaker_role = 'other') AS vader_mean__other,
       avg(tone) FILTER (speaker_role = 'analyst') AS finbert_mean__analyst,
       avg(tone) FILTER (speaker_role = 'management') AS finbert_mean__management,
       avg(tone) FILTER (speaker_role = 'operator') AS finbert_mean__operator,
       avg(tone) FILTER (speaker_role = 'other') AS finbert_mean__other
FROM ({{facts}}) WHERE speaker_role IS NOT NULL GROUP BY ALL
