"""Domain-agnostic DataFrame operations designed to stay parallel under heavy key skew."""
