"""Build the analyst review sheet from stored tables and convert its edits into change records."""
