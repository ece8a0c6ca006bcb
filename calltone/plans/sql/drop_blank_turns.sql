{{feed_turns}}
