-- Expression over the relations l and c.
l.symbol IS NOT DISTINCT FROM c.symbol AND l.company_name IS NOT DISTINCT FROM c.company_name
AND l.year IS NOT DISTINCT FROM c.year AND l.quarter IS NOT DISTINCT FROM c.quarter
AND l.date IS NOT DISTINCT FROM c.date AND l.speaker IS NOT DISTINCT FROM c.speaker
AND l.speaker_role IS NOT DISTINCT FROM c.speaker_role
AND l.clean_text IS NOT DISTINCT FROM c.clean_text
AND l.block_length IS NOT DISTINCT FROM c.block_length
