"""Data quality: declarative checks, source audits, freshness, load lag and table parity."""
