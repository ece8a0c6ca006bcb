symbol, company_name, year, quarter, date
