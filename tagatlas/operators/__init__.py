"""Table operators: tokenizing, reverse geocoding, counting, ranking and count sketches."""
