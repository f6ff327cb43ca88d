"""Statistical models: adjusted effects, intervals, segments, predictions and basket patterns."""
