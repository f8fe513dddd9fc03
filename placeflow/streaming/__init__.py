"""Streaming jobs that update tables incrementally as archives and captures arrive.

Results are independent of arrival order and batch size. A stopped job resumes from its
checkpoint without losing or duplicating rows.
"""
