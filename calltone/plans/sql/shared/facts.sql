-- The scored blocks of complete calls, relabelled.
SELECT *, {{relabelling}}, {{scores}} FROM scored_blocks WHERE {{is_complete}}
