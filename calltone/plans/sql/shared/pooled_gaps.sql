avg(vader) FILTER (speaker_role_v2 = 'management')
    - avg(vader) FILTER (speaker_role_v2 = 'analyst') AS vader_gap,
avg(tone) FILTER (speaker_role_v2 = 'management')
    - avg(tone) FILTER (speaker_role_v2 = 'analyst') AS finbert_gap
