"""How a streaming job runs: once over what has arrived, or continuously on a schedule."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def trigger_options(every: str | None) -> dict:
    """Process what has arrived and stop, or with ``every`` (such as ``"1 minute"``) keep running."""
    return {"availableNow": True} if every is None else {"processingTime": every}


def finish(query: StreamingQuery, every: str | None) -> StreamingQuery:
    """Wait for a run over the arrived files to end; leave a scheduled query running."""
    if every is None:
        query.awaitTermination()
    return query
