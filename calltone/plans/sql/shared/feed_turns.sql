SELECT * FROM ({{feed_objects}}) WHERE regexp_matches(text, {{non_space}})
