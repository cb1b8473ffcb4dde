"""Models trained on the feed, used to improve the filters and for forecasting."""
