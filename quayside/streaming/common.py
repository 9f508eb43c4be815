"""Shared trigger handling for the streaming jobs."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for every query to stop (``available_now`` queries stop by themselves).

    When one fails, the others are stopped and its error is raised at once.
    """
    end = time.monotonic() + timeout if timeout else float("inf")
    running = list(queries)
    while running and time.monotonic() < end:
        running[0].awaitTermination(1)
        for q in queries:
            if q.exception():
                for other in running:
                    other.stop()
                raise q.exception()
        running = [q for q in running if q.isActive]
