"""Machine learning replacements for the jobs' heuristics, trained and applied on Spark."""
