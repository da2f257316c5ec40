"""Data quality checks: profiling of raw data, plus integrity checks and checksums for stored tables."""
