SELECT symbol, median(vader) AS median FROM ({{facts}}) GROUP BY ALL
