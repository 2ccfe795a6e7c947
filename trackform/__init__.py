"""Spark jobs for greyhound racing form features, finishing-time models and forecasts."""
