"""Data quality: per-column checks, the declared suite and source freshness."""
