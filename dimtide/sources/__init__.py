"""Data sources and sinks: landing folders, their archive, and stored tables."""
