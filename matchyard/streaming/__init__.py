"""Structured Streaming jobs that incrementally update tables as responses and raw rows arrive.

No job uses a watermark: rows may arrive arbitrarily late and out of order, and the tables converge
to the result of a batch job over all rows.
"""
