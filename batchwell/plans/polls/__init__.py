"""Reports on sensors that poll a service for its status."""
