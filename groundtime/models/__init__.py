"""Models that assist analysts, trained on previously coded events."""
