"""Dates of text files rewritten as the files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.transactions import DATE_POSITION, quarantined_lines, rewrite_dates
from quayside.sinks.files import write_lines
from quayside.sources.landed_stream import stream_landed_lines
from quayside.sources.lines import as_line_records
from quayside.streaming.common import with_trigger


def stream_rewrite_files(
    spark: SparkSession,
    source: str,
    dest: str,
    checkpoint: str,
    *,
    as_of,
    position: int = DATE_POSITION,
    quarantine: str | None = None,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Start the stream that writes the lines of files landing under ``source`` to ``dest``, their dates in ISO form.

    One stream fills two folders: lines without the date field go to
    ``quarantine`` (Parquet, default ``<dest>_quarantine``). Each batch writes
    both under its own number (``batch=12``), and a batch that is run again after
    a stop overwrites what it left. So no line is lost or repeated. Bytes that
    aren't UTF-8 are kept. ``as_of`` is required: a stream must not change its
    date window with the clock.
    """
    quarantine = quarantine or f"{dest.rstrip('/')}_quarantine"

    def write(batch: DataFrame, number: int) -> None:
        rewritten = rewrite_dates(as_line_records(batch), as_of, position)
        quarantined_lines(rewritten, position).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={number}")
        write_lines(rewritten.filter(F.col("n_fields") > position), f"{dest.rstrip('/')}/batch={number}", "new_value", mode="overwrite")

    lines = stream_landed_lines(spark, source, f"{checkpoint.rstrip('/')}/landed-files")
    return with_trigger(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()
