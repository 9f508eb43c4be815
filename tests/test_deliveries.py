"""Files delivered again, inboxes of mixed files and encrypted files, on rows made up for the tests."""

from __future__ import annotations

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.functions.rsa import PublicKey
from quayside.plans import deliveries
from quayside.plans.deliveries import load_deliveries
from quayside.plans.mixed_inbox import load_mixed_inbox
from quayside.plans.protect import encrypt_contents
from quayside.session import unique_name

A, B = "landing/contacts/a/", "landing/contacts/b/"
HEADER_A = "FirstName,LastName,PhoneNo,City,State,Country"
HEADER_B = "FirstName,SecondName,Number,City,State,Country"
LANDINGS = [
    (A + "x.csv", 1, [HEADER_A, "Ann,Lee,1,Rome,,IT", "Bo,Ek,bad", "Ann,Lee,1,Rome,,IT"]),
    (B + "y.csv", 2, [HEADER_B, "Cy,Day"]),
    (A + "x.csv", 3, ["Dee,Fox,4"]),
    (B + "y.csv", 4, ["too,many,5,a,b,c,d"]),
    (B + "z.csv", 4, ["Eve,Gil,6"]),
    ("elsewhere/w.csv", 5, ["Flo,Hay,7"]),
]


def captured(spark, landings):
    rows = [(path, i, value, datetime(2024, 1, day)) for path, day, values in landings for i, value in enumerate(values, 1)]
    return spark.createDataFrame(rows + rows[:2], "file_path string, line_no long, value string, landed_at timestamp_ntz")


def rows_of(spark, name):
    return sorted(map(tuple, spark.table(name).select("file_path", "line_no").collect()))


@pytest.mark.parametrize("runs", [[6], [1, 2, 3, 4, 5, 6], [2, 2, 5, 6, 6]])
def test_runs_do_not_matter(spark, runs):
    target = unique_name("t_delivered")
    for seen in runs:
        load_deliveries(spark, captured(spark, LANDINGS[:seen]), target)
    assert rows_of(spark, target) == [(A + "x.csv", 1), (B + "z.csv", 1)]
    assert rows_of(spark, f"{target}_quarantine") == [(B + "y.csv", 1)]
    assert spark.table(f"{target}_landings").count() == 5


def test_only_new_landings_are_needed_and_older_ones_change_nothing(spark):
    target = unique_name("t_delivered")
    assert load_deliveries(spark, captured(spark, LANDINGS[2:3]), target) == 1
    assert load_deliveries(spark, captured(spark, LANDINGS[:1]), target) == 0
    assert load_deliveries(spark, captured(spark, LANDINGS[4:5]), target) == 1
    assert rows_of(spark, target) == [(A + "x.csv", 1), (B + "z.csv", 1)]


def test_stopped_run_is_done_again(spark, monkeypatch):
    target = unique_name("t_delivered")
    load_deliveries(spark, captured(spark, LANDINGS[:2]), target)
    before = rows_of(spark, target)
    real = deliveries.replace_files

    def stop_before_target(spark, rows, files, name):
        if name == target:
            raise OSError("stopped")
        real(spark, rows, files, name)

    def stop_before_record(spark, rows, name):
        if name.endswith("_landings"):
            raise OSError("stopped")
        append(spark, rows, name)

    monkeypatch.setattr(deliveries, "replace_files", stop_before_target)
    with pytest.raises(OSError):
        load_deliveries(spark, captured(spark, LANDINGS), target)
    assert rows_of(spark, target) == before
    monkeypatch.setattr(deliveries, "replace_files", real)
    append = deliveries.append_table
    monkeypatch.setattr(deliveries, "append_table", stop_before_record)
    with pytest.raises(OSError):
        load_deliveries(spark, captured(spark, LANDINGS), target)
    monkeypatch.setattr(deliveries, "append_table", append)
    load_deliveries(spark, captured(spark, LANDINGS), target)
    assert rows_of(spark, target) == [(A + "x.csv", 1), (B + "z.csv", 1)]
    assert rows_of(spark, f"{target}_quarantine") == [(B + "y.csv", 1)]


def test_inbox_is_loaded_by_kind(spark, scratch):
    contacts = f"{HEADER_A}\nAnn,Lee,1\nBo,Ek,bad\n{HEADER_A}\n".encode()
    paid = b"\xef\xbb\xbftxn_id,cust_id,amount,txn_date\r\n1,2,3,04/05/2024\r\n1,2\r\n"
    files = {
        "a.csv": (contacts, ("contacts_a", 4, 2, 1, 1)),
        "in/_b.csv": (f"{HEADER_B}\rCy,Day,\xe9\rCy,Day,2".encode("latin-1"), ("contacts_b", 3, 1, 1, 1)),
        "in/.c.csv.gz": (gzip.compress(paid), ("transactions", 3, 1, 1, 1)),
        "in/c d%.csv.gz": (gzip.compress(contacts), ("contacts_a", 4, 2, 1, 1)),
        "e.csv": (paid, ("transactions", 3, 1, 1, 1)),
        "late_header.csv": (b"\n" + contacts, ("unknown", 5, 0, 0, 5)),
        "broken.csv.gz": (gzip.compress(contacts * 9)[:-9], ("unknown", 0, 0, 0, 0)),
        "plain.csv.gz": (contacts, ("unknown", 0, 0, 0, 0)),
        "empty.csv": (b"", ("unknown", 0, 0, 0, 0)),
        "_empty.csv": (b"", ("unknown", 0, 0, 0, 0)),
    }
    for name, (content, _) in files.items():
        path = Path(scratch, "inbox", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    target = unique_name("t_inbox")
    report = load_mixed_inbox(spark, f"{scratch}/inbox", target, as_of="2027-01-01")
    assert {r.file_path: tuple(r)[1:] for r in report.collect()} == {name: row for name, (_, row) in files.items()}
    for table, n in {"contacts_a": 2, "contacts_b": 1, "transactions": 2, "unknown_quarantine": 5, "contacts_a_quarantine": 2}.items():
        assert spark.table(f"{target}_{table}").count() == n, table


def test_inbox_without_files(spark, scratch):
    assert load_mixed_inbox(spark, scratch, unique_name("t_inbox")).count() == 0


# A key made up for the test from two known primes; it protects nothing.
P, Q = (1 << 521) - 1, (1 << 607) - 1


def test_encrypted_files_open_with_the_private_key(spark):
    private = pow(65537, -1, (P - 1) * (Q - 1))
    key = PublicKey(7, P * Q, 65537)
    contents = {"a": b"", "b": b"\x00\xff" * 100_000, "c": b"same", "d": b"same"}
    files = spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()], "file_path string, content binary")
    rows = encrypt_contents(files, key).collect()
    opened = []
    for r in rows:
        padded = pow(int.from_bytes(r.key_enc, "big"), private, P * Q).to_bytes(key.size_bytes, "big")
        assert padded[:2] == b"\x00\x02" and len(r.content_enc) == len(contents[r.file_path]) + 28 and r.key_id == 7
        opened.append((r.file_path, r.content_enc, bytearray(padded[padded.index(0, 2) + 1 :])))
    assert len({bytes(k) for _, _, k in opened}) == 4 and all(len(k) == 32 for _, _, k in opened)
    clear = spark.createDataFrame(opened, "file_path string, c binary, k binary").select("file_path", F.aes_decrypt("c", "k", F.lit("GCM")))
    assert {path: bytes(content) for path, content in clear.collect()} == contents
