"""Reading, mutating and writing the stored tables."""
