"""Persistent tables, updated incrementally with each delivery so later runs avoid reprocessing."""
