-- Expression: the role that the keywords in speaker give.
CASE WHEN regexp_matches(lower(speaker), 'operator|moderator|coordinator') THEN 'operator'
     WHEN regexp_matches(lower(speaker), 'ceo|cfo|chief|president|coo|cto|chair|vp')
         THEN 'management'
     WHEN regexp_matches(lower(speaker),
         'analyst|research|securities|capital|bank|goldman|morgan|barclays|citi|ubs') THEN 'analyst'
     ELSE 'other' END
