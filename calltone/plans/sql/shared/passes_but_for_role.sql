-- Expression over a fact and a saved filter.
(coalesce(len(pick_symbols), 0) = 0 OR list_contains(pick_symbols, symbol))
AND (coalesce(len(pick_years), 0) = 0 OR list_contains(pick_years, year))
AND (coalesce(len(pick_quarters), 0) = 0 OR list_contains(pick_quarters, quarter))
AND (coalesce(len(pick_sections), 0) = 0 OR list_contains(pick_sections, section))
