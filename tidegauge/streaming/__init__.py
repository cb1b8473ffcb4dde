"""Structured Streaming jobs that incrementally update tables from the feed.

Data may arrive out of order and arbitrarily late, so no job uses a watermark. Each produces the
same result as its batch equivalent, regardless of micro-batch boundaries, restarts and replays.
"""
