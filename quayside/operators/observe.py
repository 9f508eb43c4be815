"""Seeing what a load reads without slowing it down.

``log_rows`` counts rows as they pass, through a Spark ``Observation``: the
count is collected from successful tasks of the action that runs the plan,
so it is reported once per run even when tasks are retried, and the rows
never leave the JVM. Writing every line to the log is opt-in
(``log_each_line``): it exposes personal data and runs the rows through
Python. ``sample_rows`` keeps each row independently with a given
probability, for looking at a small random share instead.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

LOG = logging.getLogger("quayside.lines")


def log_rows(
    df: DataFrame, name: str = "rows", log_lines: bool = False, value_col: str = "value", wait: float = 3600
) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged and count the rows that went by.

    Returns the observed DataFrame and its ``Observation``. The count is
    filled in once, by the first action that runs the plan, and is then
    written to the ``quayside.lines`` log on the driver; it can also be read
    as ``observation.get["rows"]``. Logging gives up on plans that haven't run
    after ``wait`` seconds; the observation doesn't.
    """
    observation = Observation(name)
    out = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if log_lines:
        out = log_each_line(out, value_col)

    def report() -> None:
        end, pause = time.monotonic() + wait, 0.05
        while time.monotonic() < end:
            try:
                done = observation._jo.getRowOrEmpty().isDefined()
            except Exception:  # the session has ended
                return
            if done:
                LOG.info("%s: %d rows passed", name, observation.get["rows"])
                return
            time.sleep(pause)
            pause = min(2 * pause, 5.0)

    threading.Thread(target=report, name=f"log-rows-{name}", daemon=True).start()
    return out, observation


def count_by(df: DataFrame, name: str, column: str, labels) -> tuple[DataFrame, Observation | None]:
    """Observe how many rows carry each of ``labels`` in ``column`` (plus ``rows``).

    Besides reporting the counts, the observation point keeps Catalyst from
    pushing a later filter on ``column`` below the projection that derives
    it, where the derivation would be evaluated again for every row. On a
    streaming DataFrame the counts of each micro-batch appear under ``name``
    in the query's progress, and no ``Observation`` is returned.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count(F.when(F.col(column) == F.lit(label), 1)).alias(label) for label in labels]
    if df.isStreaming:
        return df.observe(name, *metrics), None
    observation = Observation(name)
    return df.observe(observation, *metrics), observation


def filter_derived(df: DataFrame, condition, name: str = "filter") -> DataFrame:
    """``df.filter(condition)`` where ``condition`` reads columns derived in ``df``.

    Catalyst pushes filters below projections by inlining the derived
    expressions, so each would be computed once for the filter and again
    for the output. Counting the rows at an observation point first keeps
    the filter above the projection; the count is available as an
    ``Observation`` side result and costs one addition per row.
    """
    from quayside.session import unique_name

    if df.isStreaming:
        observed = df.observe(unique_name(name), F.count(F.lit(1)).alias("rows"))
    else:
        observed = df.observe(Observation(unique_name(name)), F.count(F.lit(1)).alias("rows"))
    return observed.filter(condition)


def log_each_line(df: DataFrame, value_col: str = "value", level: int = logging.INFO) -> DataFrame:
    """Log the text of every row's ``value_col`` on the executors; rows pass unchanged.

    A line's file and number lead, where ``df`` has ``file_path`` and ``line_no``.
    """
    schema = df.schema
    places = [c for c in ("file_path", "line_no") if c in df.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logger = logging.getLogger("quayside.lines")
        if not logger.handlers:
            logging.basicConfig(level=level)
        logger.setLevel(level)
        for batch in batches:
            # Lines may hold bytes that are not UTF-8.
            lines = batch.column(value_col).cast(pa.binary()).to_pylist()
            for place, line in zip(zip(*(batch.column(c).to_pylist() for c in places)) if places else repeat(()), lines):
                logger.log(level, "%s %s", ":".join(map(str, place)) or "line", None if line is None else line.decode("utf-8", "replace"))
            yield batch

    return df.mapInArrow(run, schema)


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (no shuffle)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
