"""eventide: keyed event processing on Spark.

DataFrame functions for keyed time-window aggregates, count windows, running
totals, event-time watermarks and late rows, per-key sequence detection, and
validated ingestion of text, CSV, ride logs and tagged JSON. The same
functions serve batch tables; ``eventide.streaming`` holds the Structured
Streaming forms with checkpointed state.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
