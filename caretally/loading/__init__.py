"""Jobs that modify the stored tables."""
