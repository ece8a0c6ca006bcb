SELECT symbol, speaker_role_v2, {{headline}} FROM ({{facts}}) GROUP BY ALL
