"""Randomised checks of the split and date rules against plain-Python models."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.dates import lenient_dmy_date
from quayside.functions.fields import split_fields
from quayside.streaming.copy import stream_copy_lines


def python_split(line: str) -> list[str]:
    """A plain split at every comma with trailing empty fields removed."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if not parts and line == "":
        return [""]
    return parts


EARLY_OR_LATE = "outside 1583-9999"


def python_lenient_date(text: str, as_of: dt.date):
    """Day/month/year rolled over from 1 January, two-digit years windowed."""
    m = re.match(r"[ \t]*(-?[0-9]{1,4})/[ \t]*(-?[0-9]{1,4})/[ \t]*([0-9]{1,4})(?![0-9])", text)
    if not m:
        return None
    day, month, ys = int(m.group(1)), int(m.group(2)), m.group(3)
    start = as_of.replace(year=as_of.year - 80)

    def build(y):
        total = y * 12 + (month - 1)
        yy, mm = divmod(total, 12)
        if yy < 1583 or yy > 9999:
            return EARLY_OR_LATE
        try:
            return dt.date(yy, mm + 1, 1) + dt.timedelta(days=day - 1)
        except OverflowError:
            return EARLY_OR_LATE

    if len(ys) == 2:
        y = start.year + (int(ys) - start.year) % 100
        first = build(y)
        if y == start.year and first is not EARLY_OR_LATE and first <= start:
            return build(y + 100)
        return first
    return build(int(ys))


FIELD = st.text(alphabet=st.sampled_from(list("ab ,\"é1")), max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(FIELD, min_size=1, max_size=40))
def test_split_matches_python_model(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, v string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("v")).alias("f")).collect()}
    assert [got[i] for i in range(len(lines))] == [python_split(v) for v in lines]


DAY = st.integers(-40, 400)
MONTH = st.integers(-30, 40)
YEAR = st.one_of(st.integers(0, 99).map(lambda y: f"{y:02d}"), st.integers(1600, 2600).map(str), st.integers(1, 9).map(str))
TAIL = st.sampled_from(["", " 10:30", "x", "/5", "0"])
BLANK = st.sampled_from(["", " ", "\t"])


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(BLANK, DAY, MONTH, BLANK, YEAR, TAIL), min_size=1, max_size=50), st.dates(dt.date(2001, 1, 1), dt.date(2090, 12, 31)))
def test_dates_match_python_model(spark, parts, as_of):
    if as_of.month == 2 and as_of.day == 29:
        as_of = as_of.replace(day=28)
    texts = [f"{b1}{d}/{b2}{m}/{y}{t}" for b1, d, m, b2, y, t in parts]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "i long, v string")
    # Collected as text: dates before year 1 have no Python equivalent.
    got = {r.i: r.d for r in df.select("i", lenient_dmy_date(F.col("v"), as_of).cast("string").alias("d")).collect()}
    for i, text in enumerate(texts):
        want = python_lenient_date(text, as_of)
        if want is EARLY_OR_LATE or (want is not None and want.year < 1583):
            continue
        assert got[i] == (want.isoformat() if want else None), (text, as_of, got[i], want)


def test_copy_stream_takes_hidden_and_gzip_files_once(spark, scratch):
    landing, dest, ckpt = f"{scratch}/landing", f"{scratch}/dest", f"{scratch}/ckpt"
    os.makedirs(f"{landing}/p")
    arrivals = [
        {"p/a.csv": b"a1\r\na2", "p/_b.csv": b"b1\n"},
        {"p/.c.csv.gz": gzip.compress(b"\xef\xbb\xbfc1\rc2\n"), "p/d.csv": b"", "p/_e.csv": b"e1\ne2\r\ne3\re4\n"},
        {},
    ]
    want = []
    for arrival in arrivals:
        for rel, data in arrival.items():
            with open(f"{landing}/{rel}", "wb") as f:
                f.write(data)
        stream_copy_lines(spark, landing, dest, ckpt, split_bytes=4).awaitTermination()
        want_now = sorted(spark.read.text(dest).select(F.col("value").cast("binary")).collect())
        want = want_now
    assert sorted(bytes(r[0]) for r in want) == sorted([b"a1", b"a2", b"b1", b"c1", b"c2", b"e1", b"e2", b"e3", b"e4"])
    assert os.path.exists(f"{landing}/p/_b.csv")


HEADER_A = "FirstName,LastName,PhoneNo,City,State,Country"


def python_contact(line: str):
    """Status and typed row of one variant A line, by the loader's rules."""
    if HEADER_A in line:
        return "header", None
    fields = python_split(line) if line != "" else [""]
    if line and not line.strip(","):
        fields = []
    if len(fields) > 6:
        return "too_many_fields", None
    phone = None
    if len(fields) > 2:
        text = fields[2]
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            return "bad_integer", None
        phone = int(text)
    row = [fields[i] if i < len(fields) else None for i in range(6)]
    row[2] = phone
    return "ok", tuple(row)


CONTACT_FIELD = st.one_of(
    st.text(alphabet=st.sampled_from(list("ab é-+")), max_size=5),
    st.integers(-(2**64), 2**64).map(str),
    st.sampled_from(["", "007", "+5", " 5", "5.0", "9-8", "9223372036854775807", "9223372036854775808"]),
)
CONTACT_LINE = st.one_of(
    st.lists(CONTACT_FIELD, min_size=0, max_size=8).map(",".join),
    st.sampled_from([HEADER_A, "x," + HEADER_A, HEADER_A.lower(), ",,,,,", ""]),
)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(st.lists(CONTACT_LINE, min_size=1, max_size=60))
def test_contact_classification_matches_python_model(spark, lines):
    from quayside.operators.delimited import classify_lines
    from quayside.plans.contacts import CONTACTS_A

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: r for r in classify_lines(df, CONTACTS_A).collect()}
    for i, line in enumerate(lines):
        status, row = python_contact(line)
        r = got[i]
        assert r.status == status, (line, r.status, status)
        if row is not None:
            assert tuple(r[n] for n in CONTACTS_A.names) == row, line
