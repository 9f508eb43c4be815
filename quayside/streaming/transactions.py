"""Transaction dates normalised as lines land, into an append-only text folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.observe import filter_derived
from quayside.sources.lines import as_line_records
from quayside.plans.transactions import MIN_FIELDS, quarantined_lines, rewrite_dates
from quayside.streaming.common import with_trigger


def stream_normalize_dates(
    spark: SparkSession,
    lines: DataFrame,
    dest: str,
    checkpoint: str,
    *,
    as_of,
    quarantine: str | None = None,
    trigger: str | None = "available_now",
) -> list[StreamingQuery]:
    """Start the streams writing rewritten lines to ``dest`` and rejects to ``quarantine``.

    ``as_of`` is required: a stream must not change its date window with the
    clock between micro-batches.
    """
    rewritten = rewrite_dates(as_line_records(lines), as_of)
    # Filtered after the fields are cut, or every line would be cut once for the filter and again for the output.
    dated = filter_derived(rewritten.select("n_fields", "new_value"), F.col("n_fields") >= MIN_FIELDS, "dated-lines")
    out = dated.select(F.col("new_value").alias("value"))
    quarantine = quarantine or f"{dest.rstrip('/')}_quarantine"
    base = checkpoint.rstrip("/")
    q1 = with_trigger(
        out.writeStream.format("text").option("path", dest).option("checkpointLocation", f"{base}/lines"), trigger
    ).start()
    q2 = with_trigger(
        quarantined_lines(rewritten)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{base}/quarantine"),
        trigger,
    ).start()
    return [q1, q2]
