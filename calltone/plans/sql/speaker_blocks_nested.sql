WITH turns AS ({{feed_turns}})
{{blocks_of_turns}}
