"""DataFrame transformations designed for skewed data, where a single key may account for most rows."""
