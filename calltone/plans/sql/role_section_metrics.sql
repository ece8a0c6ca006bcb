WITH facts AS ({{facts}})
{{role_section_table}}
