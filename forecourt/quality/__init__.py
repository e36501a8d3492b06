"""Data quality: validating, profiling, deduplicating and repairing listings."""
