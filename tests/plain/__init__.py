"""Brute-force reference implementations that compute expected results with plain Python and standard library parsers.

This package uses neither placeflow nor Spark. Each class has one method per query plan, named after that plan.
"""
