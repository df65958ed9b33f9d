"""Wildfire pipelines: land data from a paginated API, repair faulty extracts, and analyse the fires."""
