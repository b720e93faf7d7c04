"""The warehouse and its batch jobs: loads, models, the daily run and incremental refreshes."""
