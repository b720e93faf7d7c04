"""Read tables and landed JSON, validate responses and flatten their records."""
