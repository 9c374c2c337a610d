"""Input table readers, result writers and shared scratch storage for intermediate data."""
