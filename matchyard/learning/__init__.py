"""Models trained on the current matches: winners, durations, volumes and team segments."""
