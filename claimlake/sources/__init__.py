"""Data sources and sinks: landing files, databases, stored tables and scratch space."""
