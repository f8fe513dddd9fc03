"""Storage layer for published, versioned and intermediate tables."""
