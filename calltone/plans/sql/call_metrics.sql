WITH facts AS ({{facts}})
{{call_table}}
