SELECT row_id, section FROM ({{relabel_roles}})
