"""Analyses that explain the index by event type, location, actor and change over time."""
