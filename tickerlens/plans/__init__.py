"""End-to-end jobs: read inputs, transform, write tables."""
