"""Contact lines loaded into a typed table as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.delimited import HEADER, OK, classify_lines
from quayside.operators.observe import count_by
from quayside.plans.contacts import CONTACT_FOLDERS, LAYOUTS, QUARANTINE_SCHEMA, REJECT_REASONS
from quayside.sources.lines import as_line_records
from quayside.fs import HadoopFS
from quayside.sinks.tables import create_table, table_exists
from quayside.streaming.common import with_trigger


def _table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _check_stream_target(spark: SparkSession, name: str) -> None:
    """Refuse a target that already holds rows not written by a stream.

    A stream sink keeps a commit log inside the table folder, and readers
    then see only the files in that log; rows written by batch jobs before
    would silently disappear from view.
    """
    if not table_exists(spark, name):
        return
    location = _table_location(spark, name)
    if location is None or HadoopFS(spark, location).exists(f"{location.rstrip('/')}/_spark_metadata"):
        return
    if not spark.table(name).isEmpty():
        raise ValueError(
            f"table {name} already holds rows written by batch jobs; stream into a new table "
            "(a stream's commit log would hide those rows)"
        )


def stream_load_contacts(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    variant: str = "a",
    quarantine: str | None = None,
    trigger: str | None = "available_now",
    filter_folder: bool = True,
) -> list[StreamingQuery]:
    """Start the streams that append accepted lines to ``target``.

    ``lines`` is a streaming DataFrame of captured line records (see
    ``quayside.sources.lines.stream_line_records``, filtered to the
    variant's landing folder unless ``filter_folder`` is false) or of the
    lines of landed files (``quayside.sources.landed_stream``). The target and the
    quarantine (default ``<target>_quarantine``) are created from their
    declared schemas when missing and must be written only by these
    streams: their file-sink logs decide which files readers see.
    """
    layout = LAYOUTS[variant]
    for name in (target, quarantine or f"{target}_quarantine"):
        _check_stream_target(spark, name)
    if filter_folder and "file_path" in lines.columns:
        lines = lines.filter(F.col("file_path").startswith(CONTACT_FOLDERS[variant]))
    classified = classify_lines(as_line_records(lines), layout)
    quarantine = quarantine or f"{target}_quarantine"
    for name, schema in ((target, layout.schema), (quarantine, QUARANTINE_SCHEMA)):
        if not table_exists(spark, name):
            create_table(spark, name, schema, "parquet")
    # Per-batch counts appear in each query's progress (observedMetrics).
    labels = (HEADER, OK, *REJECT_REASONS)
    counted, _ = count_by(classified, f"load-{target}", "status", labels)
    accepted = counted.filter(F.col("status") == OK).select(*layout.names)
    counted_q, _ = count_by(classified, f"quarantine-{target}", "status", labels)
    rejects = counted_q.filter(F.col("status").isin(*REJECT_REASONS)).select(
        "file_path", "line_no", "value", F.col("status").alias("reason")
    )
    base = checkpoint.rstrip("/")
    q1 = with_trigger(accepted.writeStream.option("checkpointLocation", f"{base}/target"), trigger).toTable(target)
    q2 = with_trigger(rejects.writeStream.option("checkpointLocation", f"{base}/quarantine"), trigger).toTable(quarantine)
    return [q1, q2]
