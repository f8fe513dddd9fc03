"""DataFrame transformations that make up the school and restaurant jobs."""
