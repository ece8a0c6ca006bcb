"""DataFrame transformations, from raw payloads to metric tables."""
