(symbol IS NOT NULL AND company_name IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
 AND date IS NOT NULL)
