"""Read, validate and write stored tables."""
