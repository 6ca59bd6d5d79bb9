"""Serving layer: incremental export, schema evolution and versioned releases."""
