"""Loads, copies and exports that must neither lose, alter nor expose data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.functions.fields import split_fields
from quayside.plans.contacts import load_contacts
from quayside.plans.protect import hash_columns
from quayside.plans.transfer import export_table_shards
from quayside.session import unique_name
from quayside.sinks.tables import append_table, create_table
from quayside.sources.lines import read_lines
from quayside.streaming.copy import stream_copy_lines

NAMES = ["my file.csv", "_é.csv", "a#b.csv", ".q?x.csv", "_100%25.csv", "sub dir/_x.csv"]


def land(folder: str, name: str, text: str, modified: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text + "\n")
    os.utime(path, (modified, modified))


def copied(spark, scratch: str) -> list[str]:
    stream_copy_lines(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    return sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())


def test_stream_reads_files_that_land_late_once(spark, scratch):
    land(f"{scratch}/in", "b.csv", "b", 1000)
    assert copied(spark, scratch) == ["b"]
    land(f"{scratch}/in", "a_old.csv", "a", 900)
    land(f"{scratch}/in", "c.csv", "c", 1100)
    assert copied(spark, scratch) == ["a", "b", "c"]
    assert copied(spark, scratch) == ["a", "b", "c"]


def test_any_file_name_is_read(spark, scratch):
    for i, name in enumerate(NAMES):
        land(f"{scratch}/in", name, str(i), 1000 + i)
    got = {r.file_path: bytes(r.line).decode() for r in read_lines(spark, f"{scratch}/in").collect()}
    assert got == {name: str(i) for i, name in enumerate(NAMES)}
    assert copied(spark, scratch) == [str(i) for i in range(len(NAMES))]


def test_unknown_columns_are_refused_and_letter_case_still_protects(spark):
    df = spark.createDataFrame([("Ada", "L")], "first_name string, last_name string")
    for wrong in ("last_nam", " last_name"):
        with pytest.raises(ValueError, match="no such columns"):
            hash_columns(df, ["first_name", wrong])
    assert hash_columns(df, ["First_Name"]).first().first_name != "Ada"


def test_fields_keep_bytes_that_are_not_utf8(spark):
    line = F.lit(b"Jov\xeb,,x\xff,,").cast("string")
    got = spark.range(1).select(F.transform(split_fields(line), lambda x: x.cast("binary"))).first()[0]
    assert [bytes(x) for x in got] == [b"Jov\xeb", b"", b"x\xff"]


def test_a_failed_quarantine_leaves_the_target_alone(spark, scratch):
    target = unique_name("contacts")
    land(f"{scratch}/in", "a.csv", "Ada,L,1,c,s,IN", 1000)
    load_contacts(spark, f"{scratch}/in", target)
    land(f"{scratch}/in", "b.csv", "Bob,M,2,c,s,IN", 1001)
    for mode in ("replace", "append"):
        with pytest.raises(Exception):
            load_contacts(spark, f"{scratch}/in", target, mode=mode, quarantine="no_such_database.rejects")
        assert [r.first_name for r in spark.table(target).collect()] == ["Ada"]


def test_append_goes_by_column_name(spark):
    name = unique_name("places")
    create_table(spark, name, spark.createDataFrame([], "state string, city string").schema)
    append_table(spark, spark.createDataFrame([("Pune", "MH")], "city string, state string"), name)
    row = spark.table(name).first()
    assert (row.state, row.city) == ("MH", "Pune")
    with pytest.raises(ValueError, match="columns"):
        append_table(spark, spark.createDataFrame([("x",)], "town string"), name, spark.createDataFrame([], "town string").schema)


def test_named_shards_in_json(spark, scratch):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    files = export_table_shards(df, f"{scratch}/out", "part", fmt="json")
    assert all(f.endswith(".json") for f in files)
    assert spark.read.schema(df.schema).json(f"{scratch}/out").collect() == df.collect()
