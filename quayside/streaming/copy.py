"""Lines of files copied to a destination folder as the files land."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.landed_stream import stream_landed_lines
from quayside.streaming.common import with_trigger


def stream_copy_lines(
    spark: SparkSession,
    source: str,
    dest: str,
    checkpoint: str,
    trigger: str | None = "available_now",
    split_bytes: int = 128 << 20,
) -> StreamingQuery:
    """Start a stream copying every line of files landing under ``source`` to ``dest``.

    The destination is an append-only text folder committed through the file
    sink's log; ``checkpoint`` records progress so a restart copies no file
    twice. Sources are only read.
    """
    lines = stream_landed_lines(spark, source, f"{checkpoint.rstrip('/')}/landed-files", split_bytes=split_bytes)
    out = lines.select(F.col("line").cast("string").alias("value"))
    writer = out.writeStream.format("text").option("path", dest).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
