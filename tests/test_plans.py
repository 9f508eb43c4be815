"""Plan shapes that matter at scale: no shuffles, no Python, pruned scans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quayside.operators.delimited import classify_lines
from quayside.plans.contacts import CONTACTS_A
from quayside.plans.protect import hash_columns
from quayside.plans.transactions import rewrite_dates
from quayside.sources.lines import read_lines

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_narrow_jvm_only(df):
    plan = physical(df)
    assert "Exchange" not in plan, plan
    assert not any(node in plan for node in PYTHON_NODES), plan


def line_table(spark, scratch):
    path = os.path.join(scratch, "lines")
    # One contact line made up for the test.
    spark.createDataFrame(
        [("landing/contacts/a/f.csv", 1, "Ana,Roy,1,Pune,MH,IN", dt.datetime(2026, 1, 1))],
        "file_path string, line_no long, value string, landed_at timestamp_ntz",
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_contact_classification_is_one_narrow_stage(spark, scratch):
    lines = line_table(spark, scratch).filter(F.col("file_path").startswith("landing/contacts/a/"))
    df = classify_lines(lines.select("file_path", "line_no", "value"), CONTACTS_A).filter(F.col("status") == "ok")
    assert_narrow_jvm_only(df)
    plan = physical(df)
    assert "landed_at" not in plan.split("ReadSchema")[-1].split("\n")[0]
    assert "StartsWith(file_path" in plan


def test_date_rewrite_is_one_narrow_stage(spark, scratch):
    df = rewrite_dates(line_table(spark, scratch).select("file_path", "line_no", "value"), "2027-01-01")
    assert_narrow_jvm_only(df)
    assert "*(" in physical(df)  # whole-stage generated code


def test_hashing_stays_in_the_jvm(spark, scratch):
    df = hash_columns(line_table(spark, scratch).select("value", "file_path"), ["value"])
    assert_narrow_jvm_only(df)


def test_visible_files_use_the_text_source(spark, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("x\n")
    df = read_lines(spark, root)
    assert_narrow_jvm_only(df)
    assert "FileScan text" in physical(df)


def test_key_lookup_never_reads_the_private_exponent(spark, scratch):
    from quayside.functions import rsa

    path = os.path.join(scratch, "keys")
    spark.createDataFrame(
        [(1, "RSA", 2048, "0f", 3, "ff", dt.datetime(2026, 1, 1), None)],
        "key_id long, algorithm string, bits int, modulus_hex string, public_exponent long, "
        "private_exponent_hex string, created_at timestamp, retired_at timestamp",
    ).write.parquet(path)
    keys = spark.read.parquet(path)
    assert rsa.current_public_key(keys).key_id == 1
    lookup = rsa.public_key_columns(keys)
    assert "private_exponent_hex" not in physical(lookup)
