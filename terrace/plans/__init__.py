"""Layer configurations and the jobs that build raw, base, curated and enriched tables."""
