"""Column helpers and the small per-file syntax flattener."""
