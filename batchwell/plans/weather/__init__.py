"""City weather pipeline: fetch from an HTTP service, publish per run, and aggregate across runs."""
