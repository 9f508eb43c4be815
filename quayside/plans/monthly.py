"""Landed transactions by month: published as one folder each, and summed up per customer.

Files are delivered again, whole or in part. Of the copies of a line, named by
its file and number, only the last one to land counts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import with_lenient_date
from quayside.functions.fields import field, split_fields
from quayside.operators.delimited import TOO_FEW_FIELDS, TOO_MANY_FIELDS
from quayside.operators.merge import newest_by
from quayside.plans.transactions import DEFAULT_AS_OF, MIN_FIELDS, QUARANTINE_SCHEMA, TXN_COLUMNS, TXN_HEADER, classify_transactions
from quayside.session import unique_name
from quayside.sinks.tables import replace_table
from quayside.sources.landing import landing_table

BAD_AMOUNT = "bad_amount"


def last_deliveries(lines: DataFrame) -> DataFrame:
    """Each line once, as it landed last."""
    return newest_by(lines.select("file_path", "line_no", "landed_at", "value"), ["file_path", "line_no"], ["landed_at"]).drop("landed_at")


def publish_months(spark: SparkSession, lines: DataFrame, target: str, *, as_of=None, quarantine: str | None = None) -> None:
    """Publish the transaction ``lines`` as the table ``target``, whose files lie in one folder per month.

    Lines without a date share a folder. All months change in one step: a failed
    run leaves the old ones, and publishing unchanged deliveries again gives the
    same rows. Rejected lines are the rows of ``quarantine`` (default
    ``<target>_quarantine``) afterwards.
    """
    read = classify_transactions(last_deliveries(lines), as_of)
    rejected = read.where(F.col("line_status").isin(TOO_FEW_FIELDS, TOO_MANY_FIELDS))
    replace_table(spark, rejected.select("file_path", "line_no", "value", F.col("line_status").alias("reason")), quarantine or f"{target}_quarantine", QUARANTINE_SCHEMA)
    accepted = read.where(F.col("line_status") == "ok")
    months = accepted.select("file_path", "line_no", *TXN_COLUMNS, F.date_format("txn_date", "yyyy-MM").alias("month"))
    replace_table(spark, months, target, partition_by=["month"])


def quoted_fields(line: Column) -> Column:
    """The fields of a line whose commas count only outside double quotes; quotes and trailing empty fields vanish."""
    # Every second part between quotes was inside them. Its commas are written as
    # an escape while the line is split; the escape character itself is escaped too.
    parts = F.split(F.replace(line, F.lit("\x02"), F.lit("\x02b")), '"', -1)
    aside = F.transform(parts, lambda part, i: F.when(i % 2 == 1, F.replace(part, F.lit(","), F.lit("\x02a"))).otherwise(part))
    back = lambda f: F.replace(F.replace(f, F.lit("\x02a"), F.lit(",")), F.lit("\x02b"), F.lit("\x02"))
    return F.transform(split_fields(F.array_join(aside, "")), back)


def classify_amounts(lines: DataFrame, as_of=None) -> DataFrame:
    """``lines`` with ``status``, ``cust_id``, ``month``, the ``status_text`` in capitals, and the ``amount``."""
    base = lines.where(~F.col("value").contains(TXN_HEADER)).withColumn("f", quoted_fields(F.col("value")))
    fields = F.col("f")
    staged = base.withColumn("amount_text", F.translate(field(fields, 2), ",", "")).withColumn("date_text", field(fields, 3))
    staged = with_lenient_date(staged, "date_text", "date", as_of)
    sound = F.col("amount_text").rlike(r"^-?[0-9]{1,18}(\.[0-9]{1,2})?\z")
    status = F.when(F.size("f") < MIN_FIELDS, TOO_FEW_FIELDS).when(F.size("f") > len(TXN_COLUMNS), TOO_MANY_FIELDS).when(~sound, BAD_AMOUNT).otherwise("ok")
    iso = F.when(F.col("date_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date_text").try_cast("date"))
    label = F.translate(F.trim(field(fields, 4)), string.ascii_lowercase, string.ascii_uppercase)
    return staged.select(
        "file_path", "line_no", "value", status.alias("line_status"), field(fields, 1).alias("cust_id"),
        F.date_format(F.coalesce("date", iso), "yyyy-MM").alias("month"), F.when(label != "", label).alias("status"),
        F.when(sound, F.col("amount_text")).try_cast("decimal(20,2)").alias("amount"),
    )


def customer_spend_of(read: DataFrame) -> DataFrame:
    """Number and exact sum of the accepted transactions per customer, month and status."""
    accepted = read.where(F.col("line_status") == "ok")
    return accepted.groupBy("cust_id", "month", "status").agg(F.count("*").alias("transactions"), F.sum("amount").cast("decimal(38,2)").alias("total"))


# Entry points over a landing-zone table folder -------------------------------------


def publish_transactions_by_month(spark: SparkSession, tables_dir: str, target: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publishes all landed transactions in one folder per month and returns them read back."""
    target = target or unique_name("transactions_by_month")
    publish_months(spark, landing_table(spark, tables_dir, "txn_lines"), target, as_of=as_of)
    return spark.table(target).select("file_path", "line_no", "month", *TXN_COLUMNS)


def summarize_customer_spend(spark: SparkSession, tables_dir: str, quarantine: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's transactions per month and status; rejected lines go to the table ``quarantine``."""
    read = classify_amounts(last_deliveries(landing_table(spark, tables_dir, "txn_lines")), as_of)
    rejected = read.where(F.col("line_status") != "ok").select("file_path", "line_no", "value", F.col("line_status").alias("reason"))
    replace_table(spark, rejected, quarantine or unique_name("customer_spend_quarantine"), QUARANTINE_SCHEMA)
    return customer_spend_of(read)


# DuckDB statements of what the jobs return, over the captured tables.


def _monthly_sql() -> tuple[str, str]:
    from quayside.functions.dates import lenient_dmy_date_duckdb
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB

    last = f"""
WITH last AS (
    SELECT DISTINCT ON (file_path, line_no) file_path, line_no, value FROM txn_lines ORDER BY file_path, line_no, landed_at DESC, value DESC
), kept AS (SELECT * FROM last WHERE NOT contains(value, '{TXN_HEADER}'))"""
    date = lenient_dmy_date_duckdb("f[4]", DEFAULT_AS_OF)
    columns = ", ".join("txn_date" if c == "txn_date" else f"f[{i + 1}] AS {c}" for i, c in enumerate(TXN_COLUMNS))
    months = f"""{last}
SELECT file_path, line_no, strftime(txn_date, '%Y-%m') AS month, {columns}
FROM (SELECT *, {date} AS txn_date FROM (SELECT *, {SPLIT_FIELDS_DUCKDB.format(v="value")} AS f FROM kept) WHERE len(f) BETWEEN 4 AND 8)"""
    parts = "string_split(value, '\"')"
    joined = f"array_to_string([CASE WHEN i % 2 = 0 THEN replace({parts}[i], ',', chr(64976)) ELSE {parts}[i] END FOR i IN range(1, len({parts}) + 1)], '')"
    spend = f"""{last}, split AS (
    SELECT [replace(x, chr(64976), ',') FOR x IN {SPLIT_FIELDS_DUCKDB.format(v="line")}] AS f FROM (SELECT {joined} AS line FROM kept)
), read AS (
    SELECT f[2] AS cust_id, replace(f[3], ',', '') AS amount, nullif(trim(f[5], ' '), '') AS label, f,
           coalesce({date}, CASE WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f[4] AS DATE) END) AS date
    FROM split WHERE len(f) BETWEEN 4 AND 8
)
SELECT cust_id, strftime(date, '%Y-%m') AS month, translate(label, '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS status,
       count(*) AS transactions, CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DECIMAL(38, 2)) AS total
FROM read WHERE regexp_full_match(amount, '-?[0-9]{{1,18}}(\\.[0-9]{{1,2}})?') GROUP BY ALL"""
    return months, spend


TRANSACTIONS_BY_MONTH_SQL, CUSTOMER_SPEND_SQL = _monthly_sql()
