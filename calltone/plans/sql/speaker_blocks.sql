WITH turns AS ({{extract_turns}})
{{blocks_of_turns}}
