SELECT selection_id, facts.*
FROM ({{facts}}) facts JOIN report_selections
  ON {{passes_but_for_role}}
 AND (coalesce(len(pick_roles), 0) = 0 OR list_contains(pick_roles, speaker_role_v2))
