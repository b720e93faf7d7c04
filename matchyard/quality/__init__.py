"""Data tests, integrity checks and audits of loaded data."""
