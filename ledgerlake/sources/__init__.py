"""Data sources and sinks: landing folders, extracts, catalog tables and scratch space."""
