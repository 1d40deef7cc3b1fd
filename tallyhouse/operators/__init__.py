"""DataFrame transformations that process all stores and months at once."""
