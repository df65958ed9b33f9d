"""Football results from a database table: paginated reads, extracts, season totals, ratings and a forecast model."""
