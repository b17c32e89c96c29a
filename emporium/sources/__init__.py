"""Reading the raw exports and writing, merging and publishing layer tables."""
