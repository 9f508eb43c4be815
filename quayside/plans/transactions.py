"""Transaction lines: date normalisation, loading and audit.

Transaction files hold ``txn_id,cust_id,amount,txn_date,status,channel,
store,note`` with the date at field 3 written day/month/year. The date
rewrite keeps every line with at least four fields, replaces field 3 by its
``yyyy-MM-dd`` form when it parses under the lenient rule of
``quayside.functions.dates`` and rejoins the fields with commas (so
trailing commas vanish either way). Lines with fewer than four fields
cannot be rewritten and go to a quarantine as ``too_few_fields``.

All of it is one scan and one projection per output, fully inside generated
code: no shuffle, no Python. The skewed backfill file is just more splits.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.fs import HadoopFS
from quayside.functions.dates import with_lenient_date
from quayside.functions.digests import hex_digest
from quayside.functions.fields import field as field_at
from quayside.functions.fields import join_fields, replace_field_at, split_fields
from quayside.operators.delimited import TOO_FEW_FIELDS, TOO_MANY_FIELDS
from quayside.operators.observe import count_by, filter_derived
from quayside.session import new_work_dir, unique_name
from quayside.sinks.files import write_lines
from quayside.sinks.tables import replace_table, written_aside
from quayside.sources.landing import landing_table
from quayside.sources.lines import as_line_records, read_lines

DATE_POSITION = 3
MIN_FIELDS = DATE_POSITION + 1
TXN_COLUMNS = ["txn_id", "cust_id", "amount", "txn_date", "status", "channel", "store", "note"]
# Header text of transaction files (their first four column names).
TXN_HEADER = "txn_id,cust_id,amount,txn_date"
TXN_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "txn_date" else T.StringType()) for c in TXN_COLUMNS]
)
REWRITTEN = "rewritten"
KEPT = "kept"
LOG = logging.getLogger("quayside.transactions")

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class RewriteReport:
    destination: str
    quarantine: str | None
    counts: dict = field(default_factory=dict)


def rewrite_dates(lines: DataFrame, as_of=None, position: int = DATE_POSITION, value_col: str = "value") -> DataFrame:
    """Input columns plus ``n_fields``, ``date_text``, ``date``, ``outcome`` and ``new_value``.

    ``outcome`` is ``rewritten`` (the field parsed), ``kept`` (it did not) or
    ``too_few_fields`` (no such field; ``new_value`` is NULL). Callers that
    drop short lines should filter on ``n_fields``: a filter on ``outcome``
    would be pushed below the projection and parse every date twice.
    """
    staged = lines.withColumn("__fields", split_fields(F.col(value_col)))
    staged = staged.withColumn("n_fields", F.size("__fields"))
    enough = F.col("n_fields") > position
    staged = staged.withColumn("date_text", F.when(enough, field_at(F.col("__fields"), position)))
    staged = with_lenient_date(staged, "date_text", "date", as_of)
    iso = F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.col("date_text"))
    outcome = F.when(~enough, F.lit(TOO_FEW_FIELDS)).when(F.col("date").isNotNull(), F.lit(REWRITTEN)).otherwise(F.lit(KEPT))
    new_value = F.when(enough, join_fields(replace_field_at(F.col("__fields"), position, iso)))
    return staged.select(
        *lines.columns, "n_fields", "date_text", "date", outcome.alias("outcome"), new_value.alias("new_value")
    )


def rewrite_date_fields(lines: DataFrame, positions: list[int], as_of=None) -> DataFrame:
    """Input columns plus ``n_fields``, ``n_rewritten`` and ``new_value``, with the date at each of ``positions`` in ISO form.

    A field that isn't a date stays as it is, and a position beyond the line's
    end is passed over; a line with none of them has a NULL ``new_value``.
    """
    chosen = sorted(set(positions))
    if not chosen or chosen[0] < 0:
        raise ValueError("name one field position or more, counted from 0")
    staged = lines.withColumn("__fields", split_fields(F.col("value"))).withColumn("n_fields", F.size("__fields"))
    for p in chosen:
        staged = with_lenient_date(staged.withColumn("__text", field_at(F.col("__fields"), p)), "__text", f"__date{p}", as_of).drop("__text")
    fields = F.col("__fields")
    parts, after = [], 0
    for p in chosen:  # the fields between the chosen ones stay in one piece
        iso = F.coalesce(F.date_format(f"__date{p}", "yyyy-MM-dd"), field_at(fields, p))
        parts += [F.slice(fields, after + 1, p - after), F.when(F.col("n_fields") > p, F.array(iso)).otherwise(F.array().cast("array<string>"))]
        after = p + 1
    whole = F.concat(*parts, F.slice(fields, after + 1, F.greatest(F.col("n_fields"), F.lit(1))))
    rewritten = sum((F.col(f"__date{p}").isNotNull().cast("int") for p in chosen), F.lit(0))
    new_value = F.when(F.col("n_fields") > chosen[0], join_fields(whole))
    return staged.select(*lines.columns, "n_fields", rewritten.alias("n_rewritten"), new_value.alias("new_value"))


def normalize_date_fields(
    spark: SparkSession, lines: DataFrame, dest: str, positions: list[int], *, as_of=None, quarantine: str | None = None, mode: str = "append"
) -> RewriteReport:
    """Write the lines with the dates at all ``positions`` in ISO form to the text folder ``dest``.

    For lines whose date may stand in one field or another, as when a quoted
    amount holds a comma. Lines with none of the fields go to ``quarantine`` (a
    Parquet folder, default ``<dest>_quarantine``).
    """
    rewritten = rewrite_date_fields(as_line_records(lines), positions, as_of)
    first = min(positions)
    quarantine = quarantine or f"{dest.rstrip('/')}_quarantine"
    short = filter_derived(rewritten, F.col("n_fields") <= first, "short-lines")
    short, aside = written_aside(short.select("file_path", "line_no", "value", F.lit(TOO_FEW_FIELDS).alias("reason")), "rejects")
    observation = Observation(f"normalize-date-fields-{dest}")
    observed = rewritten.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("n_rewritten") > 0, 1)).alias(REWRITTEN),
        F.count(F.when(F.col("n_fields") <= first, 1)).alias(TOO_FEW_FIELDS),
    )
    write_lines(observed.filter(F.col("n_fields") > first), dest, value_col="new_value", mode=mode)
    short.write.mode(mode).parquet(quarantine)
    HadoopFS(spark, aside).delete_own(aside)
    return RewriteReport(destination=dest, quarantine=quarantine, counts=dict(observation.get))


def normalize_dates(
    spark: SparkSession,
    lines: DataFrame,
    dest: str,
    *,
    as_of=None,
    quarantine: str | None = None,
    mode: str = "append",
    on_error: str = "reject",
    position: int = DATE_POSITION,
) -> RewriteReport:
    """Write the date-normalised lines to the text folder ``dest``.

    The date is field ``position``, counted from 0. Lines without it are written to ``quarantine`` (a Parquet
    folder, default ``<dest>_quarantine``) with reason ``too_few_fields``, or
    fail the job before anything is committed when ``on_error="fail"``.
    Other content of ``dest`` is kept unless ``mode="overwrite"``.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    rewritten = rewrite_dates(as_line_records(lines), as_of, position)
    observation = Observation(f"normalize-dates-{dest}")
    observed = rewritten.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("outcome") == REWRITTEN, 1)).alias(REWRITTEN),
        F.count(F.when(F.col("outcome") == KEPT, 1)).alias(KEPT),
        F.count(F.when(F.col("outcome") == TOO_FEW_FIELDS, 1)).alias(TOO_FEW_FIELDS),
    )
    if on_error == "fail":
        message = F.concat(
            F.lit("rejected line (too_few_fields) at "),
            F.coalesce(F.col("file_path"), F.lit("?")),
            F.lit(":"),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        )
        kept = observed.filter(F.when(F.col("n_fields") <= position, F.raise_error(message)).otherwise(F.lit(True)))
    else:
        kept = observed.filter(F.col("n_fields") > position)
    if on_error == "reject":
        quarantine = quarantine or f"{dest.rstrip('/')}_quarantine"
        counted, _ = count_by(rewritten, f"quarantine-{dest}", "outcome", (TOO_FEW_FIELDS,))
        short, aside = written_aside(quarantined_lines(counted, position), "rejects")
    write_lines(kept, dest, value_col="new_value", mode=mode)
    if on_error == "reject":  # last, so that the retry of a failed run doesn't repeat them
        short.write.mode(mode).parquet(quarantine)
        HadoopFS(spark, aside).delete_own(aside)
    report = RewriteReport(destination=dest, quarantine=quarantine if on_error == "reject" else None, counts=dict(observation.get))
    LOG.info("normalised dates into %s: %s", dest, report.counts)
    return report


def quarantined_lines(rewritten: DataFrame, position: int = DATE_POSITION) -> DataFrame:
    """The lines that have no field ``position``, with the reason."""
    return rewritten.filter(F.col("n_fields") <= position).select(
        "file_path", "line_no", "value", F.col("outcome").alias("reason")
    )


def normalize_transaction_files(
    spark: SparkSession, source: str, dest: str, as_of=None, source_format: str = "files", on_error: str = "reject"
) -> RewriteReport:
    """Entry point: normalise the transaction lines under ``source`` into ``dest``.

    ``source`` is a folder of landed text files, or a captured line table in
    Parquet with ``source_format="line_records"``.
    """
    if source_format == "files":
        lines = read_lines(spark, source)
    elif source_format == "line_records":
        lines = spark.read.parquet(source)
    else:
        raise ValueError(f"unknown source format {source_format!r}")
    return normalize_dates(spark, lines, dest, as_of=as_of, on_error=on_error)


def classify_transactions(lines: DataFrame, as_of=None) -> DataFrame:
    """Typed transaction rows with ``line_status``: header, ok, too_few/too_many_fields."""
    records = as_line_records(lines)
    staged = records.withColumn("__fields", split_fields(F.col("value")))
    n = F.size("__fields")
    status = (
        F.when(F.col("value").contains(TXN_HEADER), F.lit("header"))
        .when(n < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(n > len(TXN_COLUMNS), F.lit(TOO_MANY_FIELDS))
        .otherwise(F.lit("ok"))
    )
    staged = staged.withColumn("__date_text", field_at(F.col("__fields"), TXN_COLUMNS.index("txn_date")))
    staged = with_lenient_date(staged, "__date_text", "__txn_date", as_of)
    cols = []
    for i, name in enumerate(TXN_COLUMNS):
        cols.append((F.col("__txn_date") if name == "txn_date" else field_at(F.col("__fields"), i)).alias(name))
    return staged.select(*records.columns, status.alias("line_status"), *cols)


def load_transactions(spark: SparkSession, lines: DataFrame, target: str, *, as_of=None, quarantine: str | None = None) -> dict:
    """Replace ``target`` with the typed transaction rows; rejects to ``quarantine``."""
    classified = classify_transactions(lines, as_of)
    observation = Observation(f"load-{target}")
    observed = classified.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_status") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("line_status") == "ok", 1)).alias("accepted"),
        F.count(F.when(F.col("line_status") == TOO_FEW_FIELDS, 1)).alias(TOO_FEW_FIELDS),
        F.count(F.when(F.col("line_status") == TOO_MANY_FIELDS, 1)).alias(TOO_MANY_FIELDS),
    )
    quarantine = quarantine or f"{target}_quarantine"
    counted, _ = count_by(classified, f"quarantine-{target}", "line_status", (TOO_FEW_FIELDS, TOO_MANY_FIELDS))
    rejects = counted.filter(F.col("line_status").isin(TOO_FEW_FIELDS, TOO_MANY_FIELDS)).select(
        "file_path", "line_no", "value", F.col("line_status").alias("reason")
    )
    replace_table(spark, rejects, quarantine, QUARANTINE_SCHEMA)
    replace_table(spark, observed.filter(F.col("line_status") == "ok").select(*TXN_COLUMNS), target, TXN_SCHEMA)
    counts = dict(observation.get)
    LOG.info("loaded %s: %s", target, counts)
    return {"target": target, "quarantine": quarantine, "counts": counts}


def transaction_date_audit_of(lines: DataFrame, as_of=None) -> DataFrame:
    """Per file: lines, rewritten, kept and too_few_fields (partial aggregation)."""
    r = rewrite_dates(lines.select("file_path", "value"), as_of)
    o = F.col("outcome")
    return r.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(o == REWRITTEN, 1)).alias(REWRITTEN),
        F.count(F.when(o == KEPT, 1)).alias(KEPT),
        F.count(F.when(o == TOO_FEW_FIELDS, 1)).alias(TOO_FEW_FIELDS),
    )


def late_transaction_lines_of(lines: DataFrame, as_of=None, late_days: int = 30) -> DataFrame:
    """Per file: lines with a parsed date, lines dated ``late_days`` or more
    before they landed, and the largest such lag in days.

    Aggregated per file with partial aggregation, so a large backfill file
    adds no skew.
    """
    r = rewrite_dates(lines.select("file_path", "landed_at", "value"), as_of)
    lag = F.datediff(F.to_date("landed_at"), F.col("date")).cast("bigint")
    return r.groupBy("file_path").agg(
        F.count("date").alias("dated_lines"),
        F.count(F.when(lag >= late_days, 1)).alias("late_lines"),
        F.max(lag).alias("max_lag_days"),
    )


def pseudonymize_field(lines: DataFrame, position: int = 1, min_width: int = 32, value_col: str = "value") -> DataFrame:
    """Lines with field ``position`` replaced by its hex digest; shorter lines unchanged."""
    staged = lines.withColumn("__fields", split_fields(F.col(value_col)))
    enough = F.size("__fields") > position
    digest = hex_digest(field_at(F.col("__fields"), position), min_width)
    new_value = F.when(enough, join_fields(replace_field_at(F.col("__fields"), position, digest))).otherwise(F.col(value_col))
    return staged.select(*[new_value.alias(c) if c == value_col else F.col(c) for c in lines.columns])


# Entry points over a landing-zone table folder ---------------------------------------

# The date window of the entry points is pinned so that reruns agree.
DEFAULT_AS_OF = "2027-01-01"


def txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_table(spark, tables_dir, "txn_lines")


def reformat_transaction_dates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Date field of every line with four or more fields, parsed to a date."""
    r = rewrite_dates(txn_lines(spark, tables_dir).select("file_path", "line_no", "value"), as_of)
    kept = filter_derived(r, F.col("n_fields") >= MIN_FIELDS, "dated-lines")
    return kept.select("file_path", "line_no", "date_text", F.col("date").alias("txn_date"))


def keep_unparsed_transaction_dates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ISO date text when the field parses, else the field's original text."""
    r = rewrite_dates(txn_lines(spark, tables_dir).select("file_path", "line_no", "value"), as_of)
    date_out = F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.col("date_text"))
    kept = filter_derived(r, F.col("n_fields") >= MIN_FIELDS, "dated-lines")
    return kept.select("file_path", "line_no", "date_text", date_out.alias("date_out"))


def normalize_transaction_dates(spark: SparkSession, tables_dir: str, dest: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Writes the normalised lines to a text folder and returns them read back."""
    dest = dest or new_work_dir(spark, "txn-dates")
    normalize_dates(spark, txn_lines(spark, tables_dir), dest, as_of=as_of)
    return spark.read.text(dest)


def normalize_chosen_date_fields(
    spark: SparkSession, tables_dir: str, dest: str | None = None, positions: tuple[int, ...] = (DATE_POSITION, DATE_POSITION + 1), as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Writes the lines with dates rewritten at either place a transaction's date can stand; returns them read back."""
    dest = dest or new_work_dir(spark, "txn-date-fields")
    normalize_date_fields(spark, txn_lines(spark, tables_dir), dest, list(positions), as_of=as_of)
    return spark.read.text(dest)


def normalize_transaction_quarantine(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lines the date rewrite rejects (fewer than four fields), with the reason."""
    return quarantined_lines(rewrite_dates(txn_lines(spark, tables_dir).select("file_path", "line_no", "value"), as_of))


def transaction_date_audit(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per landed transaction file: lines rewritten, kept and rejected."""
    return transaction_date_audit_of(txn_lines(spark, tables_dir), as_of)


def load_transactions_table(spark: SparkSession, tables_dir: str, target: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed transaction table named by the header columns; returns it."""
    target = target or unique_name("transactions")
    load_transactions(spark, txn_lines(spark, tables_dir), target, as_of=as_of)
    return spark.table(target)


def load_transactions_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs the transaction table load and returns the lines it rejected, with reasons."""
    target = target or unique_name("transactions")
    result = load_transactions(spark, txn_lines(spark, tables_dir), target, as_of=as_of)
    return spark.table(result["quarantine"])


def late_transaction_lines(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per landed transaction file: how many lines are dated 30 or more days before they landed."""
    return late_transaction_lines_of(txn_lines(spark, tables_dir), as_of)


def pseudonymize_customer_ids(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Lines with the customer id replaced by its digest, written out and read back."""
    dest = dest or new_work_dir(spark, "txn-pseudo")
    write_lines(pseudonymize_field(txn_lines(spark, tables_dir).select("value"), 1), dest)
    return spark.read.text(dest)


def split_transaction_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its list of plain comma-split fields."""
    return txn_lines(spark, tables_dir).select("file_path", "line_no", split_fields(F.col("value")).alias("fields"))


def mask_customer_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with field 1 replaced by '*' (lines with fewer fields dropped)."""
    from quayside.operators.delimited import replace_field

    return replace_field(txn_lines(spark, tables_dir).select("file_path", "line_no", "value"), 1, "*")


def nonempty_transaction_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty field of every line, with its position (a flat map)."""
    from quayside.operators.flat_map import field_positions, flat_map_rows, nonempty_field

    return flat_map_rows(
        txn_lines(spark, tables_dir), field_positions, ["value"], keep=["file_path", "line_no"], where=nonempty_field()
    )


def write_transaction_lines(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Writes every raw line to sharded text files and returns them read back."""
    dest = dest or new_work_dir(spark, "txn-lines")
    write_lines(txn_lines(spark, tables_dir).select("value"), dest)
    return spark.read.text(dest)


# DuckDB statements of what the transaction queries return (as_of 2027-01-01),
# over the captured tables registered as views under their names.


def _txn_sql():
    from quayside.functions.dates import lenient_dmy_date_duckdb
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    date = lenient_dmy_date_duckdb("f[4]", DEFAULT_AS_OF)
    with_date = f"""
WITH l AS (SELECT file_path, line_no, value, {split} AS f FROM txn_lines),
d AS (SELECT *, f[4] AS date_text, {date} AS txn_date FROM l WHERE len(f) >= 4)"""
    reformatted = with_date + "\nSELECT file_path, line_no, date_text, txn_date FROM d"
    kept = with_date + "\nSELECT file_path, line_no, date_text, coalesce(strftime(txn_date, '%Y-%m-%d'), date_text) AS date_out FROM d"
    normalized = with_date + (
        "\nSELECT array_to_string(list_concat(f[1:3], [coalesce(strftime(txn_date, '%Y-%m-%d'), date_text)], f[5:]), ',') AS value FROM d"
    )
    quarantine = (
        f"SELECT file_path, line_no, value, 'too_few_fields' AS reason FROM (SELECT *, {split} AS f FROM txn_lines) WHERE len(f) < 4"
    )
    audit = f"""
WITH l AS (SELECT file_path, {split} AS f FROM txn_lines),
d AS (SELECT file_path, len(f) >= 4 AS enough, CASE WHEN len(f) >= 4 THEN {date} END AS dt FROM l)
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE enough AND dt IS NOT NULL) AS rewritten,
       count(*) FILTER (WHERE enough AND dt IS NULL) AS kept,
       count(*) FILTER (WHERE NOT enough) AS too_few_fields
FROM d GROUP BY file_path"""
    cols = ", ".join(
        (f"{lenient_dmy_date_duckdb('f[4]', DEFAULT_AS_OF)} AS txn_date" if c == "txn_date" else f"f[{i + 1}] AS {c}")
        for i, c in enumerate(TXN_COLUMNS)
    )
    loaded = f"""
SELECT {cols} FROM (SELECT value, {split} AS f FROM txn_lines)
WHERE NOT contains(value, '{TXN_HEADER}') AND len(f) BETWEEN 4 AND 8"""
    return reformatted, kept, normalized, quarantine, audit, loaded


(
    REFORMATTED_DATES_SQL,
    KEPT_UNPARSED_DATES_SQL,
    NORMALIZED_TRANSACTION_LINES_SQL,
    NORMALIZE_QUARANTINE_SQL,
    TRANSACTION_DATE_AUDIT_SQL,
    LOADED_TRANSACTIONS_SQL,
) = _txn_sql()


def _line_sql():
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    fields = f"SELECT file_path, line_no, {split} AS fields FROM txn_lines"
    masked = (
        f"SELECT file_path, line_no, array_to_string(list_concat(f[1:1], ['*'], f[3:]), ',') AS value "
        f"FROM (SELECT file_path, line_no, {split} AS f FROM txn_lines) WHERE len(f) >= 2"
    )
    nonempty = f"""
SELECT file_path, line_no, CAST(pos AS INTEGER) AS pos, field FROM (
    SELECT file_path, line_no, unnest(range(0, len(f))) AS pos, unnest(f) AS field
    FROM (SELECT file_path, line_no, {split} AS f FROM txn_lines)
) WHERE field <> ''"""
    pseudo = f"""
SELECT CASE WHEN len(f) >= 2
            THEN array_to_string(list_concat(f[1:1], [regexp_replace(sha256(f[2]), '^0{{1,32}}', '')], f[3:]), ',')
            ELSE value END AS value
FROM (SELECT value, {split} AS f FROM txn_lines)"""
    return fields, masked, nonempty, pseudo


TRANSACTION_FIELDS_SQL, MASKED_CUSTOMER_FIELD_SQL, NONEMPTY_FIELDS_SQL, PSEUDONYMIZED_LINES_SQL = _line_sql()

WRITTEN_TRANSACTION_LINES_SQL = "SELECT value FROM txn_lines"


def _txn_quarantine_sql() -> str:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    return f"""
SELECT file_path, line_no, value,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM (SELECT file_path, line_no, value, {split} AS f FROM txn_lines)
WHERE NOT contains(value, '{TXN_HEADER}') AND (len(f) < 4 OR len(f) > 8)"""


TRANSACTION_LOAD_QUARANTINE_SQL = _txn_quarantine_sql()


def _late_sql() -> str:
    from quayside.functions.dates import lenient_dmy_date_duckdb
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    date = lenient_dmy_date_duckdb("f[4]", DEFAULT_AS_OF)
    return f"""
WITH d AS (
    SELECT file_path, landed_at, CASE WHEN len(f) >= 4 THEN {date} END AS dt
    FROM (SELECT file_path, landed_at, {split} AS f FROM txn_lines)
), l AS (SELECT file_path, dt, datediff('day', dt, CAST(landed_at AS DATE)) AS lag FROM d)
SELECT file_path, count(dt) AS dated_lines, count(*) FILTER (WHERE lag >= 30) AS late_lines,
       max(lag) AS max_lag_days
FROM l GROUP BY file_path"""


LATE_TRANSACTION_LINES_SQL = _late_sql()



def _chosen_fields_sql() -> str:
    from quayside.functions.dates import lenient_dmy_date_duckdb
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    iso = [f"coalesce(strftime({lenient_dmy_date_duckdb(f'f[{i}]', DEFAULT_AS_OF)}, '%Y-%m-%d'), f[{i}])" for i in (4, 5)]
    return f"""
SELECT array_to_string(list_concat(f[1:3], [{iso[0]}], CASE WHEN len(f) > 4 THEN [{iso[1]}] ELSE [] END, f[6:]), ',') AS value
FROM (SELECT {SPLIT_FIELDS_DUCKDB.format(v="value")} AS f FROM txn_lines) WHERE len(f) >= 4"""


CHOSEN_DATE_FIELDS_SQL = _chosen_fields_sql()
