"""Ready-made jobs and reports over a data folder.

Each takes a session and the folder that holds the input tables, and returns a DataFrame. Those
that publish also take an ``output`` folder; without one they write to a new folder in shared
storage. ``sql/`` states the same results in DuckDB's SQL wherever SQL can, as a cross-check.
"""
