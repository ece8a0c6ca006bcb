SELECT * REPLACE (nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name,
                  nullif(structured_content, '') AS structured_content)
FROM transcripts
