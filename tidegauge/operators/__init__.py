"""Reusable DataFrame transformations that jobs are composed of."""
