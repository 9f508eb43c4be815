"""Loading contact CSV lines into typed tables.

Contact files come in two header variants that fill the same six columns:

* variant A, header ``FirstName,LastName,PhoneNo,City,State,Country``;
* variant B, header ``FirstName,SecondName,Number,City,State,Country``.

The loader reads the lines of a landing folder (or a captured line table),
drops every line containing the variant's header text, splits the rest at
every comma, and fills the declared columns by position. The phone column
is a 64-bit integer. A line with more than six fields or a phone that is
not an optional sign and digits within 64 bits is rejected with a reason;
with ``on_error="reject"`` rejected lines go to a quarantine, with
``on_error="fail"`` the first one fails the job before the target changes.
The target is created from the declared schema when missing and then
replaced (default) or appended to. Counts of lines read, headers, accepted
and rejected lines are observed during the write, without a second pass.

The plan is a scan, one projection and a filter per output: no shuffle, so
it scales with the number of input splits. The quarantine output scans the
input a second time rather than caching it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.fs import HadoopFS
from quayside.functions.digests import hex_digest
from quayside.operators.delimited import (
    BAD_INTEGER,
    HEADER,
    OK,
    TOO_FEW_FIELDS,
    TOO_MANY_FIELDS,
    DelimitedLayout,
    classify_lines,
)
from quayside.operators.observe import count_by, log_each_line
from quayside.session import unique_name
from quayside.sinks.tables import append_table, ready_to_append, replace_table, written_aside
from quayside.sources.landing import landing_table
from quayside.sources.lines import as_line_records, read_lines

# The two contact file variants: header text exactly as the files carry it,
# and the declared columns the fields fill by position.
CONTACTS_A = DelimitedLayout(
    header="FirstName,LastName,PhoneNo,City,State,Country",
    schema=T.StructType(
        [
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("phone_no", T.LongType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
)

CONTACTS_B = DelimitedLayout(
    header="FirstName,SecondName,Number,City,State,Country",
    schema=T.StructType(
        [
            T.StructField("first_name", T.StringType()),
            T.StructField("second_name", T.StringType()),
            T.StructField("number", T.LongType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
)

# Landing folders of the two variants, relative to the landing root.
CONTACT_FOLDERS = {"a": "landing/contacts/a/", "b": "landing/contacts/b/"}
LAYOUTS = {"a": CONTACTS_A, "b": CONTACTS_B}

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

REJECT_REASONS = (TOO_MANY_FIELDS, BAD_INTEGER, TOO_FEW_FIELDS)

LOG = logging.getLogger("quayside.load")


@dataclass
class LoadReport:
    target: str
    quarantine: str | None
    counts: dict = field(default_factory=dict)


def _metrics(status: str = "status"):
    s = F.col(status)
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(s == HEADER, 1).otherwise(0)).alias("headers"),
        F.sum(F.when(s == OK, 1).otherwise(0)).alias("accepted"),
        F.sum(F.when(s == TOO_MANY_FIELDS, 1).otherwise(0)).alias(TOO_MANY_FIELDS),
        F.sum(F.when(s == BAD_INTEGER, 1).otherwise(0)).alias(BAD_INTEGER),
        F.sum(F.when(s == TOO_FEW_FIELDS, 1).otherwise(0)).alias(TOO_FEW_FIELDS),
    ]


def fail_on_rejects(classified: DataFrame, what: str = "line") -> DataFrame:
    """Rows pass unchanged; the first rejected row raises an error naming its reason."""
    message = F.concat(
        F.lit(f"rejected {what} ("),
        F.col("status"),
        F.lit(") at "),
        F.coalesce(F.col("file_path"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
    bad = F.col("status").isin(*REJECT_REASONS)
    return classified.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _write(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType, mode: str, fmt: str | None) -> None:
    if mode == "replace":
        replace_table(spark, df, name, schema, fmt)
    elif mode == "append":
        append_table(spark, df, name, schema, fmt)
    else:
        raise ValueError(f"unknown write mode {mode!r}; use replace or append")


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    layout: DelimitedLayout,
    target: str,
    *,
    mode: str = "replace",
    on_error: str = "reject",
    quarantine: str | None = None,
    fmt: str | None = None,
    transform_accepted=None,
    out_schema: T.StructType | None = None,
    log_lines: bool = False,
) -> LoadReport:
    """Load delimited lines into ``target`` under ``layout``.

    ``mode`` is ``replace`` or ``append``; either creates a missing target
    from the declared schema. ``on_error`` is
    ``reject`` (bad lines to ``quarantine``, default ``<target>_quarantine``)
    or ``fail``. ``transform_accepted`` may rewrite the accepted rows (for
    example to pseudonymise a column) before they are written under
    ``out_schema``. ``log_lines`` logs every raw line, headers included, at
    info level as it is read (off by default: it exposes personal data,
    repeats on task retries and routes the rows through Python).
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    records = as_line_records(lines)
    if log_lines:
        records = log_each_line(records)
    # The layout may have any column names, also those of the line and its status.
    fields = T.StructType([T.StructField(f"__field{i}", f.dataType) for i, f in enumerate(layout.schema)])
    classified = classify_lines(records, replace(layout, schema=fields))
    observation = Observation(f"load-{target}")
    observed = classified.observe(observation, *_metrics())
    if on_error == "fail":
        kept = fail_on_rejects(observed.filter(F.col("status") != HEADER))
    else:
        kept = observed.filter(F.col("status") == OK)
    accepted = kept.select(*fields.names).toDF(*layout.names)
    schema = layout.schema
    if transform_accepted is not None:
        accepted = transform_accepted(accepted)
        schema = out_schema or accepted.schema
    report = LoadReport(target=target, quarantine=None, counts={})
    # A failure leaves the rows of both tables alone. So a replaced target comes
    # last. For appends, both tables are seen to first and the rejects computed;
    # they are added after the target's rows, or a retry would repeat them.
    aside = None
    if on_error == "reject":
        quarantine = quarantine or f"{target}_quarantine"
        counted, quarantine_obs = count_by(classified, f"quarantine-{target}", "status", REJECT_REASONS)
        rejects = counted.filter(F.col("status").isin(*REJECT_REASONS)).select(
            "file_path", "line_no", "value", F.col("status").alias("reason")
        )
        if transform_accepted is not None:
            # Rejected lines may hold the very values the transform protects.
            rejects = rejects.withColumn("value", hex_digest(F.col("value"), 64))
        if mode == "append":
            ready_to_append(spark, target, schema, fmt)
            ready_to_append(spark, quarantine, QUARANTINE_SCHEMA, fmt)
            rejects, aside = written_aside(rejects, "rejects")
        else:
            _write(spark, rejects, quarantine, QUARANTINE_SCHEMA, mode, fmt)
        report.quarantine = quarantine
        report.counts["quarantined"] = sum(quarantine_obs.get[r] for r in REJECT_REASONS)
    _write(spark, accepted, target, schema, mode, fmt)
    if aside:
        _write(spark, rejects, quarantine, QUARANTINE_SCHEMA, mode, fmt)
        HadoopFS(spark, aside).delete_own(aside)
    counts = dict(observation.get)
    LOG.info("loaded %s: %s", target, counts)
    report.counts = counts | report.counts
    return report


def load_contacts(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    *,
    variant: str = "a",
    mode: str = "replace",
    on_error: str = "reject",
    quarantine: str | None = None,
    source_format: str = "files",
    fmt: str | None = None,
    log_lines: bool = False,
) -> LoadReport:
    """Entry point: load contact lines from ``source`` into ``target``.

    ``source`` is a landing folder of CSV files (``source_format="files"``),
    a captured line table in Parquet (``"line_records"``, filtered to the
    variant's landing folder), or a DataFrame of lines.
    """
    layout = LAYOUTS[variant]
    if isinstance(source, DataFrame):
        lines = source
    elif source_format == "files":
        lines = read_lines(spark, source)
    elif source_format == "line_records":
        lines = spark.read.parquet(source).filter(F.col("file_path").startswith(CONTACT_FOLDERS[variant]))
    else:
        raise ValueError(f"unknown source format {source_format!r}")
    return load_lines(
        spark, lines, layout, target, mode=mode, on_error=on_error, quarantine=quarantine, fmt=fmt, log_lines=log_lines
    )


def contact_lines_of(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    lines = landing_table(spark, tables_dir, "contact_lines")
    return lines.filter(F.col("file_path").startswith(CONTACT_FOLDERS[variant]))


def classify_contact_file_lines(lines: DataFrame) -> DataFrame:
    """Classify captured contact lines, each under its folder's variant.

    Lines outside both variant folders are classified without a header rule
    under variant A's columns.
    """
    records = lines.select(*[c for c in ("file_path", "line_no", "value", "landed_at") if c in lines.columns])
    a = CONTACTS_A
    b = CONTACTS_B
    in_b = F.col("file_path").startswith(CONTACT_FOLDERS["b"])
    in_a = F.col("file_path").startswith(CONTACT_FOLDERS["a"])
    header_hit = F.when(in_a, F.col("value").contains(a.header)).when(in_b, F.col("value").contains(b.header)).otherwise(F.lit(False))
    classified = classify_lines(records, DelimitedLayout(header=None, schema=a.schema))
    return classified.withColumn("status", F.when(header_hit, F.lit(HEADER)).otherwise(F.col("status")))


def contact_load_audit_of(lines: DataFrame, by: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """Per file (or other ``by`` columns): lines read, header lines, accepted and rejected by reason.

    Aggregated with partial (map-side) aggregation, so a file holding a
    large share of all lines adds no skew: each task ships one row per file.
    """
    s = F.col("status")
    return classify_contact_file_lines(lines).groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == HEADER, 1)).alias("headers"),
        F.count(F.when(s == OK, 1)).alias("accepted"),
        F.count(F.when(s == TOO_MANY_FIELDS, 1)).alias("too_many_fields"),
        F.count(F.when(s == BAD_INTEGER, 1)).alias("bad_integer"),
    )


# Entry points over a landing-zone table folder -------------------------------------


def load_contacts_replace(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Variant A lines replace the rows of a typed contact table; returns the table."""
    target = target or unique_name("contacts_a")
    load_lines(spark, contact_lines_of(spark, tables_dir, "a"), CONTACTS_A, target)
    return spark.table(target)


def load_contacts_replace_b(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Variant B lines replace the rows of a typed contact table; returns the table."""
    target = target or unique_name("contacts_b")
    load_lines(spark, contact_lines_of(spark, tables_dir, "b"), CONTACTS_B, target)
    return spark.table(target)


def load_contacts_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Runs the variant A load and returns its quarantine of rejected lines."""
    target = target or unique_name("contacts_a")
    report = load_lines(spark, contact_lines_of(spark, tables_dir, "a"), CONTACTS_A, target)
    return spark.table(report.quarantine)


def load_contacts_quarantine_b(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Runs the variant B load and returns its quarantine of rejected lines."""
    target = target or unique_name("contacts_b")
    report = load_lines(spark, contact_lines_of(spark, tables_dir, "b"), CONTACTS_B, target)
    return spark.table(report.quarantine)


def contact_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed contact file, how the loader classes its lines."""
    return contact_load_audit_of(landing_table(spark, tables_dir, "contact_lines"))


def contact_load_audit_by_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for each landing of a file, so files that land twice are counted per landing."""
    return contact_load_audit_of(landing_table(spark, tables_dir, "contact_lines"), ("file_path", "landed_at"))


def drop_contact_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All captured contact lines except those containing the variant A header."""
    from quayside.operators.delimited import drop_header_lines

    return drop_header_lines(landing_table(spark, tables_dir, "contact_lines"), CONTACTS_A.header)


def contact_fields_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant A data lines with their fields named by position, as text."""
    from quayside.operators.delimited import drop_header_lines, fields_to_columns, with_fields

    lines = drop_header_lines(contact_lines_of(spark, tables_dir, "a"), CONTACTS_A.header)
    names = ["first_name", "last_name", "phone_no", "city", "state", "country"]
    return fields_to_columns(with_fields(lines), names, keep=["file_path", "line_no"])


def contact_phone_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant A data lines with the phone field typed as a 64-bit integer."""
    from quayside.functions.fields import field, split_fields
    from quayside.functions.integers import parse_long
    from quayside.operators.delimited import drop_header_lines

    lines = drop_header_lines(contact_lines_of(spark, tables_dir, "a"), CONTACTS_A.header)
    text = field(split_fields(F.col("value")), 2)
    staged = lines.select("file_path", "line_no", text.alias("phone_text"))
    phone = parse_long(F.col("phone_text"))
    return staged.select(
        "file_path",
        "line_no",
        "phone_text",
        phone.alias("phone_no"),
        (F.col("phone_text").isNull() | phone.isNotNull()).alias("ok"),
    )


def load_contacts_pseudonymized(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Variant A load whose table holds the phone's hex digest instead of the phone."""
    target = target or unique_name("contacts_a_pseudo")
    out_schema = T.StructType(
        [
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("phone_digest", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    )

    def pseudonymize(df: DataFrame) -> DataFrame:
        return df.select(
            "first_name",
            "last_name",
            hex_digest(F.col("phone_no").cast("string")).alias("phone_digest"),
            "city",
            "state",
            "country",
        )

    load_lines(
        spark,
        contact_lines_of(spark, tables_dir, "a"),
        CONTACTS_A,
        target,
        transform_accepted=pseudonymize,
        out_schema=out_schema,
    )
    return spark.table(target)


def contact_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hex digest tokens (leading zeros cut to 32 characters) of every captured contact line."""
    lines = landing_table(spark, tables_dir, "contact_lines")
    return lines.select("file_path", "line_no", hex_digest(F.col("value")).alias("digest"))


def contact_line_full_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard 64-character hex SHA-256 of every captured contact line."""
    lines = landing_table(spark, tables_dir, "contact_lines")
    return lines.select("file_path", "line_no", hex_digest(F.col("value"), 64).alias("digest"))


# DuckDB statements of what the contact queries return, over the captured
# tables registered as views under their names. Tests compare them with the
# Spark jobs.


def _contacts_sql(variant: str) -> tuple[str, str]:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB
    from quayside.functions.integers import PARSE_LONG_DUCKDB

    layout = LAYOUTS[variant]
    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    phone = PARSE_LONG_DUCKDB.format(t="f[3]")
    base = f"""
WITH l AS (
    SELECT file_path, line_no, value, {split} AS f
    FROM contact_lines
    WHERE starts_with(file_path, '{CONTACT_FOLDERS[variant]}') AND NOT contains(value, '{layout.header}')
), c AS (
    SELECT *, f[3] AS phone_text, {phone} AS phone,
           CASE WHEN len(f) > 6 THEN 'too_many_fields'
                WHEN f[3] IS NOT NULL AND {phone} IS NULL THEN 'bad_integer' END AS reason
    FROM l
)"""
    n = layout.names
    accepted = (
        base
        + f"\nSELECT f[1] AS {n[0]}, f[2] AS {n[1]}, phone AS {n[2]}, f[4] AS {n[3]}, f[5] AS {n[4]}, f[6] AS {n[5]}"
        + "\nFROM c WHERE reason IS NULL"
    )
    rejected = base + "\nSELECT file_path, line_no, value, reason FROM c WHERE reason IS NOT NULL"
    return accepted, rejected


LOADED_CONTACTS_A_SQL, QUARANTINED_CONTACTS_A_SQL = _contacts_sql("a")
LOADED_CONTACTS_B_SQL, QUARANTINED_CONTACTS_B_SQL = _contacts_sql("b")

PSEUDONYMIZED_CONTACTS_A_SQL = f"""
SELECT first_name, last_name,
       regexp_replace(sha256(CAST(phone_no AS VARCHAR)), '^0{{1,32}}', '') AS phone_digest,
       city, state, country
FROM ({LOADED_CONTACTS_A_SQL})
"""

CONTACT_LINES_WITHOUT_HEADER_SQL = f"""
SELECT file_path, line_no, value, landed_at FROM contact_lines
WHERE NOT contains(value, '{CONTACTS_A.header}')
"""


def _fields_sql() -> str:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    cols = ", ".join(
        f"CASE WHEN len(f) <= 6 THEN f[{i + 1}] END AS {name}"
        for i, name in enumerate(["first_name", "last_name", "phone_no", "city", "state", "country"])
    )
    return f"""
SELECT file_path, line_no, {cols},
       CASE WHEN len(f) > 6 THEN 'too_many_fields' ELSE 'ok' END AS status
FROM (SELECT file_path, line_no, {split} AS f FROM contact_lines
      WHERE starts_with(file_path, 'landing/contacts/a/') AND NOT contains(value, '{CONTACTS_A.header}'))
"""


CONTACT_FIELD_COLUMNS_SQL = _fields_sql()


def _phone_types_sql() -> str:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB
    from quayside.functions.integers import PARSE_LONG_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    phone = PARSE_LONG_DUCKDB.format(t="phone_text")
    return f"""
SELECT file_path, line_no, phone_text, {phone} AS phone_no,
       (phone_text IS NULL OR {phone} IS NOT NULL) AS ok
FROM (SELECT file_path, line_no, ({split})[3] AS phone_text FROM contact_lines
      WHERE starts_with(file_path, 'landing/contacts/a/') AND NOT contains(value, '{CONTACTS_A.header}'))
"""


CONTACT_PHONE_TYPES_SQL = _phone_types_sql()


def _audit_sql(by: str = "file_path") -> str:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB
    from quayside.functions.integers import PARSE_LONG_DUCKDB

    split = SPLIT_FIELDS_DUCKDB.format(v="value")
    phone = PARSE_LONG_DUCKDB.format(t="f[3]")
    return f"""
WITH c AS (
    SELECT {by},
           CASE WHEN starts_with(file_path, 'landing/contacts/a/') AND contains(value, '{CONTACTS_A.header}') THEN 'header'
                WHEN starts_with(file_path, 'landing/contacts/b/') AND contains(value, '{CONTACTS_B.header}') THEN 'header'
                WHEN len(f) > 6 THEN 'too_many_fields'
                WHEN f[3] IS NOT NULL AND {phone} IS NULL THEN 'bad_integer'
                ELSE 'ok' END AS status
    FROM (SELECT *, {split} AS f FROM contact_lines)
)
SELECT {by}, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'ok') AS accepted,
       count(*) FILTER (WHERE status = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (WHERE status = 'bad_integer') AS bad_integer
FROM c GROUP BY {by}
"""


CONTACT_LOAD_AUDIT_SQL = _audit_sql()
CONTACT_AUDIT_BY_LANDING_SQL = _audit_sql("file_path, landed_at")

CONTACT_LINE_DIGESTS_SQL = """
SELECT file_path, line_no, regexp_replace(sha256(value), '^0{1,32}', '') AS digest FROM contact_lines
"""

CONTACT_LINE_FULL_DIGESTS_SQL = "SELECT file_path, line_no, sha256(value) AS digest FROM contact_lines"
