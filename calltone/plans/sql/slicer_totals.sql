SELECT symbol, year, quarter, section, {{headline}}
FROM ({{facts}}) GROUP BY CUBE (symbol, year, quarter, section) HAVING count(*) > 0
