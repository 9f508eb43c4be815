"""Loaders and rewrites on small hand-built lines, odd lines included."""

from __future__ import annotations

import pytest

from quayside.operators.delimited import classify_lines, drop_header_lines, fields_to_columns, with_fields
from quayside.plans.contacts import CONTACTS_A, CONTACTS_B, contact_load_audit_of, load_lines
from quayside.plans.transactions import normalize_dates, rewrite_dates, transaction_date_audit_of
from quayside.session import unique_name

A_HEADER = "FirstName,LastName,PhoneNo,City,State,Country"

# (line, expected status, expected typed row or None). Names are made up for the test.
CONTACT_CASES = [
    (A_HEADER, "header", None),
    ("x," + A_HEADER, "header", None),
    ("﻿" + A_HEADER, "header", None),
    ("FirstName,SecondName,Number,City,State,Country", "bad_integer", None),
    ("firstname,lastname,phoneno,city,state,country", "bad_integer", None),
    ("Ana,Roy,9876543210,Pune,MH,IN", "ok", ("Ana", "Roy", 9876543210, "Pune", "MH", "IN")),
    ("Ana,Roy,007", "ok", ("Ana", "Roy", 7, None, None, None)),
    ("Ana,Roy,1,,MH,", "ok", ("Ana", "Roy", 1, "", "MH", None)),
    ("Ana,Roy,1,Pune,MH,IN,,,", "ok", ("Ana", "Roy", 1, "Pune", "MH", "IN")),
    ("", "ok", ("", None, None, None, None, None)),
    (",,,,,", "ok", (None, None, None, None, None, None)),
    ("Ana,Roy,1,Pune,MH,IN,extra", "too_many_fields", None),
    ('Ana,Roy,1,"Pune, East",MH,IN', "too_many_fields", None),
    ("Ana,Roy,98-76,Pune,MH,IN", "bad_integer", None),
    ("Ana,Roy,9223372036854775808,Pune,MH,IN", "bad_integer", None),
    ("Ana,Roy,,Pune,MH,IN", "bad_integer", None),
    ("Ana,Roy,+919876543210,Pune,MH,IN", "ok", ("Ana", "Roy", 919876543210, "Pune", "MH", "IN")),
    (" Ana , Roy ,5, Pune ,MH, in", "ok", (" Ana ", " Roy ", 5, " Pune ", "MH", " in")),
]


def contact_lines(spark, values, folder="landing/contacts/a/"):
    rows = [(f"{folder}f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no long, value string")


def test_contact_classification(spark):
    df = classify_lines(contact_lines(spark, [c[0] for c in CONTACT_CASES]), CONTACTS_A)
    got = {r.line_no: r for r in df.collect()}
    for i, (line, status, row) in enumerate(CONTACT_CASES):
        r = got[i + 1]
        assert r.status == status, line
        if row is not None:
            assert tuple(r[n] for n in CONTACTS_A.names) == row, line


def test_header_drop_is_exact_substring(spark):
    df = contact_lines(spark, [A_HEADER, A_HEADER.lower(), "FirstName, LastName,PhoneNo,City,State,Country", "a" + A_HEADER + "z"])
    assert [r.value for r in drop_header_lines(df, A_HEADER).collect()] == [
        A_HEADER.lower(),
        "FirstName, LastName,PhoneNo,City,State,Country",
    ]


def test_fields_to_columns_flags_long_lines(spark):
    df = with_fields(contact_lines(spark, ["a,b", "1,2,3,4,5,6,7"]))
    rows = fields_to_columns(df, ["c1", "c2", "c3", "c4", "c5", "c6"], keep=["line_no"]).collect()
    assert tuple(rows[0]) == (1, "a", "b", None, None, None, None, "ok")
    assert tuple(rows[1]) == (2, None, None, None, None, None, None, "too_many_fields")


def test_load_replaces_and_quarantines(spark):
    target = unique_name("t_contacts")
    lines = contact_lines(spark, [c[0] for c in CONTACT_CASES] * 2)
    report = load_lines(spark, lines, CONTACTS_A, target)
    accepted = [c for c in CONTACT_CASES if c[1] == "ok"]
    rejected = [c for c in CONTACT_CASES if c[1] not in ("ok", "header")]
    assert spark.table(target).count() == 2 * len(accepted)
    assert spark.table(report.quarantine).count() == 2 * len(rejected)
    assert report.counts["lines"] == 2 * len(CONTACT_CASES)
    assert report.counts["headers"] + report.counts["accepted"] + report.counts["too_many_fields"] + report.counts["bad_integer"] == report.counts["lines"]
    assert report.counts["quarantined"] == 2 * len(rejected)
    # A rerun replaces rather than adds.
    load_lines(spark, lines, CONTACTS_A, target)
    assert spark.table(target).count() == 2 * len(accepted)
    assert spark.table(target).schema == CONTACTS_A.schema


def test_fail_mode_keeps_previous_rows(spark):
    target = unique_name("t_strict")
    good = contact_lines(spark, ["Ana,Roy,1,Pune,MH,IN"])
    load_lines(spark, good, CONTACTS_A, target)
    bad = contact_lines(spark, ["Bo,Li,2,X,Y,Z", "Ana,Roy,98-76,Pune,MH,IN"])
    with pytest.raises(Exception, match="bad_integer"):
        load_lines(spark, bad, CONTACTS_A, target, on_error="fail")
    assert [tuple(r) for r in spark.table(target).collect()] == [("Ana", "Roy", 1, "Pune", "MH", "IN")]
    with pytest.raises(Exception, match="bad_integer"):
        load_lines(spark, bad, CONTACTS_A, target, mode="append", on_error="fail")
    assert spark.table(target).count() == 1


def test_append_mode_adds_without_deduplication(spark):
    target = unique_name("t_append")
    lines = contact_lines(spark, ["Ana,Roy,1,Pune,MH,IN"])
    load_lines(spark, lines, CONTACTS_A, target, mode="append")
    load_lines(spark, lines, CONTACTS_A, target, mode="append")
    assert spark.table(target).count() == 2


def test_variant_b_treats_a_header_as_data(spark):
    df = classify_lines(contact_lines(spark, [A_HEADER, "FirstName,SecondName,Number,City,State,Country"]), CONTACTS_B)
    assert [r.status for r in df.collect()] == ["bad_integer", "header"]


def test_contact_audit_sums(spark):
    a = contact_lines(spark, [c[0] for c in CONTACT_CASES])
    b = contact_lines(spark, ["FirstName,SecondName,Number,City,State,Country", A_HEADER, "x,y,1"], "landing/contacts/b/")
    rows = {r.file_path: r for r in contact_load_audit_of(a.unionByName(b)).collect()}
    ra, rb = rows["landing/contacts/a/f.csv"], rows["landing/contacts/b/f.csv"]
    assert (ra.lines, ra.headers, ra.accepted) == (len(CONTACT_CASES), 3, 8)
    assert (rb.lines, rb.headers, rb.accepted, rb.bad_integer) == (3, 1, 1, 1)


# Transaction lines made up for the test: (line, rewritten line, outcome).
TXN_CASES = [
    ("1,7,9.50,25/12/21,F", "1,7,9.50,2021-12-25,F", "rewritten"),
    ("1,,,25/12/21,,", "1,,,2021-12-25", "rewritten"),
    ("1,7,9.50,n/a,,", "1,7,9.50,n/a", "kept"),
    ("id,cust,amount,date", "id,cust,amount,date", "kept"),
    ("1,7,9.50,,F", "1,7,9.50,,F", "kept"),
    ("1,7,9.50,", None, "too_few_fields"),
    ("", None, "too_few_fields"),
    (",,,,", None, "too_few_fields"),
    ('1,7,"1,234.50",25/12/21', "1,7,\"1,234.50\",25/12/21", "kept"),
]


def txn_lines(spark, values):
    rows = [("landing/txn/f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no long, value string")


def test_transaction_rewrite_whole_lines(spark):
    rows = rewrite_dates(txn_lines(spark, [c[0] for c in TXN_CASES]), "2027-01-09").orderBy("line_no").collect()
    assert [(r.new_value, r.outcome) for r in rows] == [(c[1], c[2]) for c in TXN_CASES]


def test_normalize_writes_lines_and_quarantine(spark, scratch):
    report = normalize_dates(spark, txn_lines(spark, [c[0] for c in TXN_CASES]), f"{scratch}/out", as_of="2027-01-09")
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert got == sorted(c[1] for c in TXN_CASES if c[1] is not None)
    q = spark.read.parquet(report.quarantine)
    assert q.count() == 3 and {r.reason for r in q.collect()} == {"too_few_fields"}
    assert report.counts["lines"] == len(TXN_CASES)


def test_transaction_audit(spark):
    r = transaction_date_audit_of(txn_lines(spark, [c[0] for c in TXN_CASES]), "2027-01-09").first()
    assert (r.lines, r.rewritten, r.kept, r.too_few_fields) == (9, 2, 4, 3)


def test_repeated_landings(spark):
    import datetime as dt

    from quayside.plans.landing import repeated_landings_of

    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    # Line records made up for the test: f1 lands twice, f2 has one landing
    # time per line, f3 repeats a row within one landing.
    rows = [
        ("f1", 1, "a", t[0]), ("f1", 2, "b", t[0]), ("f1", 1, "a", t[1]), ("f1", 2, "b", t[1]),
        ("f2", 1, "a", t[0]), ("f2", 2, "b", t[1]), ("f2", 3, "c", t[2]),
        ("f3", 1, "a", t[0]), ("f3", 1, "a", t[0]),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, value string, landed_at timestamp_ntz")
    got = [tuple(r) for r in repeated_landings_of(df).collect()]
    assert got == [("f1", 2, 2, t[0], t[1])]


def test_normalize_fail_mode_writes_nothing(spark, scratch):
    dest = f"{scratch}/strict"
    with pytest.raises(Exception, match="too_few_fields"):
        normalize_dates(spark, txn_lines(spark, [c[0] for c in TXN_CASES]), dest, as_of="2027-01-09", on_error="fail")
    import os

    assert not os.path.exists(dest) or not [n for n in os.listdir(dest) if n.startswith("part-")]
    ok = [c[0] for c in TXN_CASES if c[2] != "too_few_fields"]
    report = normalize_dates(spark, txn_lines(spark, ok), dest, as_of="2027-01-09", on_error="fail")
    assert report.counts["lines"] == len(ok) and report.quarantine is None


def test_load_with_line_logging(spark):
    target = unique_name("t_logged")
    lines = contact_lines(spark, [A_HEADER, "Ana,Roy,1,Pune,MH,IN"])
    report = load_lines(spark, lines, CONTACTS_A, target, log_lines=True)
    assert report.counts["lines"] == 2 and spark.table(target).count() == 1


def test_late_transaction_lines(spark):
    import datetime as dt

    from quayside.plans.transactions import late_transaction_lines_of

    landed = dt.datetime(2026, 3, 31, 23, 0)
    # Transaction lines made up for the test.
    rows = [
        ("f", "1,7,9.50,01/03/26", landed),  # 30 days before landing
        ("f", "1,7,9.50,02/03/26", landed),  # 29 days
        ("f", "1,7,9.50,n/a", landed),
        ("f", "short", landed),
        ("g", "1,7,9.50,31/03/26", landed),
    ]
    df = spark.createDataFrame(rows, "file_path string, value string, landed_at timestamp_ntz")
    got = {r.file_path: tuple(r)[1:] for r in late_transaction_lines_of(df, "2027-01-01").collect()}
    assert got == {"f": (2, 1, 30), "g": (1, 0, 0)}


def test_apply_schema_types_and_flags(spark):
    import datetime as dt

    from pyspark.sql import types as T

    from quayside.operators.delimited import apply_schema

    schema = T.StructType(
        [T.StructField("n", T.LongType()), T.StructField("d", T.DateType()), T.StructField("s", T.StringType())]
    )
    df = spark.createDataFrame(
        [("1", "2021-02-03", " x "), ("+7", None, ""), ("1.5", "2021-02-30", None), (None, "nope", "y")],
        "n string, d string, s string",
    )
    got = [tuple(r) for r in apply_schema(df, schema).collect()]
    assert got == [
        (1, dt.date(2021, 2, 3), " x ", True),
        (7, None, "", True),
        (None, None, None, False),
        (None, None, "y", False),
    ]
