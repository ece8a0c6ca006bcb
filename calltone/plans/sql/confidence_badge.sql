SELECT symbol, calls, blocks, finbert_avg_conf, {{badge}} AS badge
FROM (SELECT symbol, {{headline}} FROM ({{facts}}) GROUP BY ALL)
