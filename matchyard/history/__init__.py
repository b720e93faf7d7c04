"""Snapshots, change feeds and validity periods derived from the append-only raw tables."""
