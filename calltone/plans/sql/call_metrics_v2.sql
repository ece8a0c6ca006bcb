WITH facts AS MATERIALIZED ({{facts}})
{{relabelled_call_table}}
