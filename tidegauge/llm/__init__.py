"""Operators that prepare a text corpus for LLM training. See README.md in this package."""

from tidegauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
