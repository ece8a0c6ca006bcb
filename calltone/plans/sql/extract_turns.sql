SELECT * FROM ({{explode_turns}}) WHERE regexp_matches(text, {{non_space}})
