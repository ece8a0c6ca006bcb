WITH facts AS ({{facts}})
SELECT 'company' AS scope, symbol, year, quarter, {{headline}} FROM facts GROUP BY ALL
UNION ALL SELECT 'all', '', year, quarter, {{headline}} FROM facts GROUP BY year, quarter
