"""Models fitted to activity data: forecasts, level shifts, clustering and classification."""
