-- Select-list items: flags, role and section from speaker and clean_text.
regexp_matches(lower(coalesce(clean_text, '')),
    'question|can you talk about|can you discuss|could you elaborate|what is the outlook'
    || '|thank you for taking') AS has_cue,
regexp_matches(lower(coalesce(speaker, '')),
    'operator|moderator|coordinator|conference call') AS is_operator,
regexp_matches(lower(coalesce(speaker, '')),
    'ceo|cfo|coo|cto|chief|president|chair|vp|head of|general manager|gm') AS is_management,
(has_cue AND len({{words}}) > 20) OR regexp_matches(lower(coalesce(speaker, '')),
    'goldman|morgan|j\.p\.|barclays|citi|ubs|wells fargo|bofa|bank of america|deutsche'
    || '|credit suisse|jefferies|raymond james|piper sandler|canaccord|rbc|td|scotiabank|bmo|jpm'
    || '|hsbc|societe generale|sg|evercore|baird|stifel|keybanc|cowen|guggenheim') AS is_analyst,
CASE WHEN is_operator THEN 'operator' WHEN is_management THEN 'management'
     WHEN is_analyst THEN 'analyst' ELSE 'other' END AS speaker_role_v2,
CASE WHEN has_cue THEN 'Q&A' ELSE 'Prepared Remarks' END AS section
