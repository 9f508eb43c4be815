"""Flat maps, observation, sampling, sketches and stream restarts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.flat_map import field_positions, flat_map_rows, flat_map_rows_python, nonempty_field
from quayside.operators.observe import log_each_line, log_rows, sample_rows
from quayside.operators.profile import approx_distinct_by
from quayside.plans.contacts import CONTACTS_A, load_lines
from quayside.session import unique_name
from quayside.sources.lines import LINE_RECORD_SCHEMA, stream_line_records
from quayside.streaming.common import await_all
from quayside.streaming.contacts import stream_load_contacts
from quayside.streaming.transactions import stream_normalize_dates

LINES = ["a,,b,,", ",,,", "", " x ,y", "1,2,3,4,5", None]


def lines_df(spark, values=LINES):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


def python_nonempty(line):
    if line is None:
        return []
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        parts = [""]
    return [(i, p) for i, p in enumerate(parts) if p != ""]


def test_flat_map_builtin_and_python_agree(spark):
    df = lines_df(spark)
    jvm = flat_map_rows(df, field_positions, ["value"], keep=["line_no"], where=nonempty_field())
    py = flat_map_rows_python(
        df, python_nonempty, ["value"], T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("field", T.StringType())]), keep=["line_no"]
    )
    assert jvm.columns == py.columns == ["line_no", "pos", "field"]
    assert sorted(map(tuple, jvm.collect())) == sorted(map(tuple, py.collect()))
    assert sorted(map(tuple, jvm.collect())) == [(0, 0, "a"), (0, 2, "b"), (3, 0, " x "), (3, 1, "y"), (4, 0, "1"), (4, 1, "2"), (4, 2, "3"), (4, 3, "4"), (4, 4, "5")]


def test_log_rows_counts_once_and_passes_rows(spark):
    df = spark.range(1000).withColumn("value", F.col("id").cast("string"))
    out, obs = log_rows(df, name=unique_name("obs"), log_lines=True)
    assert out.count() == 1000
    assert obs.get["rows"] == 1000
    assert log_each_line(df).count() == 1000
    # A made-up line with a byte that is not UTF-8.
    odd = spark.sql("select 'a.csv' file_path, 1L line_no, cast(X'4A6FEB' as string) value")
    assert log_each_line(odd).selectExpr("hex(value) h").first().h == "4A6FEB"


def test_a_plan_that_never_runs_leaves_no_thread(spark, caplog):
    import threading
    import time

    waiting = lambda name: any(t.name == f"log-rows-{name}" for t in threading.enumerate())
    never, soon = unique_name("never"), unique_name("soon")
    log_rows(spark.range(3), name=never, wait=0.2)
    with caplog.at_level("INFO", "quayside.lines"):
        out, _ = log_rows(spark.range(3), name=soon)
        out.count()
        end = time.monotonic() + 20
        while (waiting(never) or waiting(soon)) and time.monotonic() < end:
            time.sleep(0.1)
    assert not waiting(never) and not waiting(soon)
    assert f"{soon}: 3 rows passed" in caplog.text


def test_sample_is_within_bounds_and_a_sub_multiset(spark):
    n = 200_000
    df = spark.range(n).withColumn("k", F.col("id") % 7)
    s = sample_rows(df, 0.01)
    c = s.count()
    assert abs(c - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n) + 1
    assert s.select("id").distinct().count() == c


def test_approx_distinct_within_five_percent(spark):
    rows = [("IN", i) for i in range(40_000)] + [("in", i % 300) for i in range(5_000)] + [(None, 1), (None, 2), ("x", None)]
    df = spark.createDataFrame(rows, "country string, number long")
    got = {r.country: r.approx_distinct for r in approx_distinct_by(df, "country", "number").collect()}
    exact = {"IN": 40_000, "in": 300, None: 2, "x": 0}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def _records(spark, values, folder, landed):
    rows = [(f"{folder}f{landed}.csv", i + 1, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_RECORD_SCHEMA)


def test_contact_stream_restarts_without_loss_or_repeats(spark, scratch):
    target = unique_name("t_stream")
    ckpt = f"{scratch}/ckpt"
    landing = f"{scratch}/landing"
    # Contact lines made up for the test.
    batches = [
        ["FirstName,LastName,PhoneNo,City,State,Country", "Ana,Roy,1,Pune,MH,IN", "Ana,Roy,1,Pune,MH,IN"],
        ["Bo,Li,x,P,Q,R", "Cy,Do,3"],
        ["Ed,Fu,4,,,", "a,b,1,2,3,4,5"],
    ]
    for i, batch in enumerate(batches):
        _records(spark, batch, "landing/contacts/a/", i).write.mode("append").parquet(f"{landing}/arrival={i}")
        await_all(stream_load_contacts(spark, stream_line_records(spark, landing), target, ckpt))
        # A second run with nothing new adds nothing.
        await_all(stream_load_contacts(spark, stream_line_records(spark, landing), target, ckpt))
    batch_target = unique_name("t_batch")
    all_lines = spark.read.parquet(landing).select(*[f.name for f in LINE_RECORD_SCHEMA])
    load_lines(spark, all_lines, CONTACTS_A, batch_target)
    assert sorted(map(tuple, spark.table(target).collect()), key=repr) == sorted(map(tuple, spark.table(batch_target).collect()), key=repr)
    assert spark.table(target + "_quarantine").count() == 2


def test_date_stream_matches_batch(spark, scratch):
    dest = f"{scratch}/out"
    ckpt = f"{scratch}/ckpt"
    landing = f"{scratch}/landing"
    # Transaction lines made up for the test.
    batches = [["1,7,9.50,25/12/21,F", "x"], ["1,,,31/02/21,,", "1,7,9.50,n/a"]]
    for i, batch in enumerate(batches):
        _records(spark, batch, "landing/txn/", i).write.mode("append").parquet(f"{landing}/arrival={i}")
        await_all(stream_normalize_dates(spark, stream_line_records(spark, landing), dest, ckpt, as_of="2027-01-01"))
    assert sorted(r.value for r in spark.read.text(dest).collect()) == ["1,,,2021-03-03", "1,7,9.50,2021-12-25,F", "1,7,9.50,n/a"]
    assert spark.read.parquet(dest + "_quarantine").count() == 1


def test_transaction_stream_cuts_each_line_once(spark, scratch, capsys):
    # Transaction lines made up for the test, one short and one empty.
    _records(spark, ["1,7,9.50,25/12/21,F", "x", "", ",,,,"], "landing/txn/", 0).write.parquet(f"{scratch}/landing/arrival=0")
    lines = stream_line_records(spark, f"{scratch}/landing")
    queries = stream_normalize_dates(spark, lines, f"{scratch}/out", f"{scratch}/ckpt", as_of="2027-01-01")
    await_all(queries)
    capsys.readouterr()
    queries[0].explain()
    plan = capsys.readouterr().out
    filters = [line for line in plan.splitlines() if "Filter (" in line]
    assert filters and not any("split(" in line for line in filters)
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["1,7,9.50,2021-12-25,F"]
    assert spark.read.parquet(f"{scratch}/out_quarantine").count() == 3


def test_contact_stream_refuses_a_batch_filled_target(spark, scratch):
    import pytest

    target = unique_name("t_batch_target")
    load_lines(spark, _records(spark, ["Ana,Roy,1,Pune,MH,IN"], "landing/contacts/a/", 0), CONTACTS_A, target)
    landing = f"{scratch}/landing"
    _records(spark, ["Bo,Li,2"], "landing/contacts/a/", 1).write.parquet(f"{landing}/arrival=0")
    with pytest.raises(ValueError, match="batch jobs"):
        stream_load_contacts(spark, stream_line_records(spark, landing), target, f"{scratch}/ckpt")


def test_contact_stream_stopped_mid_run_resumes_exactly(spark, scratch):
    import time

    target = unique_name("t_interrupted")
    ckpt, landing = f"{scratch}/ckpt", f"{scratch}/landing"
    # Contact lines made up for the test, one file per arrival.
    for i in range(12):
        lines = [f"N{i}_{j},S{i},{i * 100 + j},C,ST,IN" for j in range(20)] + ["bad,line,x"]
        _records(spark, lines, "landing/contacts/a/", i).coalesce(1).write.parquet(f"{landing}/arrival={i:02d}")
    queries = stream_load_contacts(
        spark, stream_line_records(spark, landing, max_files_per_trigger=1), target, ckpt, trigger="0 seconds"
    )
    deadline = time.time() + 60
    while time.time() < deadline and not all(q.lastProgress for q in queries):
        time.sleep(0.2)
    for q in queries:
        q.stop()
    partial = spark.table(target).count()
    await_all(stream_load_contacts(spark, stream_line_records(spark, landing), target, ckpt))
    rows = spark.table(target).collect()
    assert len(rows) == 12 * 20 and partial <= len(rows)
    assert len({tuple(r) for r in rows}) == len(rows)
    assert spark.table(target + "_quarantine").count() == 12


def test_contact_stream_from_landed_csv_files(spark, scratch):
    import os

    from quayside.sources.landed_stream import stream_landed_lines

    landing, target, ckpt = f"{scratch}/inbox", unique_name("t_files_stream"), f"{scratch}/ckpt"
    os.makedirs(landing)
    # Contact files made up for the test, one with a hidden name.
    files = {
        "a1.csv": b"FirstName,LastName,PhoneNo,City,State,Country\r\nAna,Roy,1,Pune,MH,IN\r\n",
        "_a2.csv": b"Bo,Li,x\nCy,Do,3\n",
    }
    for name, data in files.items():
        with open(os.path.join(landing, name), "wb") as f:
            f.write(data)
        await_all(stream_load_contacts(spark, stream_landed_lines(spark, landing, f"{ckpt}-files"), target, ckpt, filter_folder=False))
    assert sorted(map(tuple, spark.table(target).collect())) == [
        ("Ana", "Roy", 1, "Pune", "MH", "IN"),
        ("Cy", "Do", 3, None, None, None),
    ]
    assert [r.reason for r in spark.table(target + "_quarantine").collect()] == ["bad_integer"]
