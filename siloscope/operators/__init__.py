"""DataFrame transformations that process the whole fleet at once."""
