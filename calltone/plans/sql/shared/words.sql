-- Expression: the lower-cased words of clean_text.
regexp_extract_all(lower(coalesce(clean_text, '')), '[^\t-\r\x1c-\x1f\x85\pZ]+')
