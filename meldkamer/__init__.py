"""Spark jobs for an emergency-dispatch pager feed.

The package turns landed HTML listing pages into a deduplicated incident
table (batch or Structured Streaming), reports on that table over any span
of days, and builds per-service daily profiles that a pluggable analyzer
turns into stored daily analyses.  Every job is a DataFrame plan; the only
Python that runs on executors is the HTML tokenizer and the analyzer call.
"""

__all__ = ["session"]
