"""Line reading, copies, exports, named shards and table dispositions."""

from __future__ import annotations

import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from quayside.plans.protect import CONTACT_BOOK_SCHEMA
from quayside.plans.transfer import copy_text_files, export_table_shards, read_copied_lines
from quayside.session import unique_name
from quayside.sinks.files import read_csv_export, read_json_export, write_csv, write_json, write_named_shards
from quayside.sinks.tables import append_table, create_table_if_needed, replace_table
from quayside.sources.lines import read_lines

# File bytes made up for the test: every line-ending style, a BOM, Latin-1
# bytes that are not UTF-8, gzip, hidden names and empty files.
FILES = {
    "a/plain.csv": b"\xef\xbb\xbfx1,y\r\nx2\rx3\n\nx\xe94",
    "a/_under.csv": b"u1\nu2\n",
    "a/.dot.csv": b"\xef\xbb\xbfd1\r\nd1\r\n",
    "_hidden_dir/in.csv": b"h1\n",
    "b/z.csv.gz": gzip.compress(b"\xef\xbb\xbfg1\r\ng2\n"),
    "b/_z.csv.gz": gzip.compress(b"gh\n"),
    "b/empty.csv": b"",
    "b/blank.csv": b"\n",
    "b/long.csv": b"L" * 200_000 + b"\nend",
    "b/_metadata_x.csv": b"m1\n",
    "b/part._COPYING_": b"cp1\n",
    "_k=1/kv.csv": b"kv1\n",
    "_metadata/in.csv": b"md1\n",
    "b/_a=1": b"eq1\n",
}
EXPECTED = [
    ("a/plain.csv", b"x1,y"), ("a/plain.csv", b"x2"), ("a/plain.csv", b"x3"), ("a/plain.csv", b""),
    ("a/plain.csv", b"x\xe94"), ("a/_under.csv", b"u1"), ("a/_under.csv", b"u2"),
    ("a/.dot.csv", b"d1"), ("a/.dot.csv", b"d1"), ("_hidden_dir/in.csv", b"h1"),
    ("b/z.csv.gz", b"g1"), ("b/z.csv.gz", b"g2"), ("b/_z.csv.gz", b"gh"), ("b/blank.csv", b""),
    ("b/long.csv", b"L" * 200_000), ("b/long.csv", b"end"),
    ("b/_metadata_x.csv", b"m1"), ("b/part._COPYING_", b"cp1"), ("_k=1/kv.csv", b"kv1"),
    ("_metadata/in.csv", b"md1"), ("b/_a=1", b"eq1"),
]


@pytest.fixture
def landed(scratch):
    root = os.path.join(scratch, "inbox")
    for rel, data in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    return root


def test_read_lines_keeps_every_file_and_byte(spark, landed):
    got = sorted((r.file_path, bytes(r.line)) for r in read_lines(spark, landed).collect())
    assert got == sorted(EXPECTED)


def test_copy_keeps_the_multiset_and_the_source(spark, landed, scratch):
    before = {rel: open(os.path.join(landed, rel), "rb").read() for rel in FILES}
    dest = os.path.join(scratch, "copy")
    os.makedirs(dest)
    with open(os.path.join(dest, "keep.txt"), "wb") as f:
        f.write(b"old\n")
    copy_text_files(spark, landed, dest)
    got = sorted(bytes(r.line) for r in read_copied_lines(spark, dest).collect())
    assert got == sorted([e[1] for e in EXPECTED] + [b"old"])
    assert {rel: open(os.path.join(landed, rel), "rb").read() for rel in FILES} == before


# Contact rows made up for the test, with NULLs, blanks, quotes, a line break and repeats.
ODD_CONTACTS = [
    ("Ana", "", 1, " Pune ", None, "IN"),
    (None, None, None, None, None, None),
    ("Zoë", "Róy", 9223372036854775807, 'say "hi", ok', "a\nb", "\\N"),
    ("", "x", -5, "", "", ""),
    ("Ana", "", 1, " Pune ", None, "IN"),
]


def test_csv_and_json_exports_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_CONTACTS, CONTACT_BOOK_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    write_json(df, f"{scratch}/json")
    for back in (read_csv_export(spark, f"{scratch}/csv", CONTACT_BOOK_SCHEMA), read_json_export(spark, f"{scratch}/json", CONTACT_BOOK_SCHEMA)):
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_CONTACTS, key=repr)


def test_named_shards(spark, scratch):
    df = spark.createDataFrame([(f"line {i}",) for i in range(100)], "value string").repartition(3)
    dest = f"{scratch}/shards"
    names = write_named_shards(df, dest, "contacts_b", ".csv")
    assert names == [f"contacts_b-{i:05d}-of-00003.csv" for i in range(3)]
    assert sorted(os.listdir(dest)) == names
    assert sorted(r.value for r in spark.read.text(dest).collect()) == sorted(f"line {i}" for i in range(100))
    with pytest.raises(FileExistsError):
        write_named_shards(df, dest, "contacts_b", ".csv")


def test_table_shards_read_back_with_names(spark, scratch):
    df = spark.createDataFrame(ODD_CONTACTS, CONTACT_BOOK_SCHEMA).repartition(2)
    export_table_shards(df, f"{scratch}/t", "contact_book")
    back = read_csv_export(spark, f"{scratch}/t", CONTACT_BOOK_SCHEMA, with_file_name=True)
    assert all(re.fullmatch(r"contact_book-0000[01]-of-00002\.csv", r.file_name) for r in back.collect())
    assert back.count() == len(ODD_CONTACTS)


def test_create_uses_declared_schema_even_for_all_null_rows(spark):
    name = unique_name("t_create")
    df = spark.createDataFrame([(None, None, None, None, None, None)], "a string, b string, c string, d string, e string, f string")
    df = df.toDF(*CONTACT_BOOK_SCHEMA.fieldNames())
    create_table_if_needed(spark, df, name, CONTACT_BOOK_SCHEMA)
    assert spark.table(name).schema == CONTACT_BOOK_SCHEMA
    assert spark.table(name).count() == 1


def test_replace_is_idempotent_and_failure_keeps_old_rows(spark):
    name = unique_name("t_replace")
    df = spark.createDataFrame(ODD_CONTACTS, CONTACT_BOOK_SCHEMA)
    replace_table(spark, df, name, CONTACT_BOOK_SCHEMA)
    replace_table(spark, df, name, CONTACT_BOOK_SCHEMA)
    assert spark.table(name).count() == len(ODD_CONTACTS)
    failing = df.withColumn("city", F.when(F.col("number") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("city")))
    with pytest.raises(Exception, match="boom"):
        replace_table(spark, failing, name, CONTACT_BOOK_SCHEMA)
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == sorted(ODD_CONTACTS, key=repr)
    leftovers = [t.name for t in spark.catalog.listTables() if t.name.startswith(name + "__")]
    assert leftovers == []


def test_replace_keeps_definition_and_refuses_what_it_cannot_keep(spark):
    name = unique_name("t_defined")
    spark.sql(f"CREATE TABLE {name} (state string, city string) USING csv OPTIONS (sep '|') COMMENT 'towns' TBLPROPERTIES ('team' = 'maps')")
    spark.sql(f"INSERT INTO {name} VALUES ('MH', 'Pune')")
    old = replace_table(spark, spark.createDataFrame([("Agra", "UP"), ("Kochi", "KL")], "city string, state string"), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [("KL", "Kochi"), ("UP", "Agra")]
    assert [r[0] for r in spark.read.text(old).collect()] == ["MH|Pune"]
    made = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    assert all(part in made for part in ("USING csv", "COMMENT 'towns'", "'team' = 'maps'", "'sep' = '|'"))
    with pytest.raises(ValueError, match="columns"):
        replace_table(spark, spark.range(1), name)
    parted = unique_name("t_parted")
    spark.sql(f"CREATE TABLE {parted} (a int, b int) USING parquet PARTITIONED BY (b)")
    with pytest.raises(ValueError, match="partitioned"):
        replace_table(spark, spark.createDataFrame([(1, 2)], "a int, b int"), parted)


def test_null_in_a_one_column_csv_fails(spark, scratch):
    df = spark.createDataFrame([("a",), ("",), (None,)], "name string")
    with pytest.raises(Exception, match="only column, name"):
        write_csv(df, f"{scratch}/one")
    whole = df.where("name is not null")
    write_csv(whole, f"{scratch}/one-whole")
    assert sorted(r.name for r in read_csv_export(spark, f"{scratch}/one-whole", df.schema).collect()) == ["", "a"]


def test_shards_skip_tasks_without_rows_and_come_whole(spark, scratch, monkeypatch):
    from quayside.fs import HadoopFS

    df = spark.range(0, 40, 1, 4).where("id >= 20").selectExpr("cast(id as string) value")
    rename = HadoopFS.rename

    def failing(self, src, dst):
        if "-00001-of-" in dst:
            raise OSError("no rename")
        rename(self, src, dst)

    with monkeypatch.context() as m, pytest.raises(OSError, match="no rename"):
        m.setattr(HadoopFS, "rename", failing)
        write_named_shards(df, f"{scratch}/shards", "n", ".txt")
    names = write_named_shards(df, f"{scratch}/shards", "n", ".txt")
    assert names == ["n-00000-of-00002.txt", "n-00001-of-00002.txt"]
    assert all(spark.read.text(f"{scratch}/shards/{n}").count() == 10 for n in names)


def test_append_twice_triples(spark):
    name = unique_name("t_append")
    df = spark.createDataFrame(ODD_CONTACTS, CONTACT_BOOK_SCHEMA)
    replace_table(spark, df, name, CONTACT_BOOK_SCHEMA)
    append_table(spark, df, name)
    append_table(spark, df, name)
    assert spark.table(name).count() == 3 * len(ODD_CONTACTS)


def test_values_to_named_text_files(spark, scratch):
    from quayside.plans.transfer import values_to_files

    names = values_to_files(spark, ["", "é", "twice", "twice"], f"{scratch}/v", "example", ".txt")
    assert all(re.fullmatch(r"example-\d{5}-of-\d{5}\.txt", n) for n in names)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/v").collect()) == ["", "twice", "twice", "é"]


def test_byte_ranges_return_every_line_once(scratch):
    import itertools
    import random

    import pyarrow.fs as pafs

    from quayside.fs import FileEntry
    from quayside.sources.lines import byte_ranges, iter_file_lines

    rng = random.Random(3)
    # Lines made up for the test, with every ending style and empty lines.
    endings = [b"\n", b"\r\n", b"\r"]
    lines = [bytes(rng.choice(b"ab,\xe9") for _ in range(rng.randrange(0, 12))) for _ in range(400)]
    body = b"".join(line + rng.choice(endings) for line in lines[:-1]) + lines[-1]
    data = b"\xef\xbb\xbf" + body
    path = os.path.join(scratch, "_ranged.csv")
    with open(path, "wb") as f:
        f.write(data)
    fs, p = pafs.FileSystem.from_uri("file://" + path)
    expected = list(iter_file_lines(fs.open_input_stream(p), False))
    brute = re.split(rb"\r\n|\r|\n", body)
    assert expected == (brute if brute[-1] else brute[:-1])
    for split in (1, 2, 3, 7, 64, 1000):
        entry = FileEntry(path, "_ranged.csv", len(data), 0)
        got = []
        for a, b in byte_ranges(entry, split):
            with fs.open_input_file(p) as f:
                got.extend(iter_file_lines(f, False, a, b))
        assert got == expected, split
    assert list(itertools.islice(iter_file_lines(fs.open_input_stream(p), False), 1)) == [brute[0]]


def test_hidden_file_split_into_ranges(spark, scratch):
    root = os.path.join(scratch, "big")
    os.makedirs(root)
    lines = [f"row {i}".encode() for i in range(5000)]
    with open(os.path.join(root, "_big.csv"), "wb") as f:
        f.write(b"\r\n".join(lines) + b"\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        df = read_lines(spark, root)
        assert sorted(bytes(r.line) for r in df.collect()) == sorted(lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_command_line_load_and_export(spark, scratch):
    from quayside.__main__ import run

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    # Contact lines made up for the test.
    with open(os.path.join(inbox, "a.csv"), "wb") as f:
        f.write(b"FirstName,LastName,PhoneNo,City,State,Country\nAna,Roy,1,Pune,MH,IN\nBo,Li,x\n")
    target = unique_name("cli_contacts")
    out = run(["load-contacts", "--source", inbox, "--target", target], spark)
    assert (out["lines"], out["headers"], out["accepted"], out["bad_integer"]) == (3, 1, 1, 1)
    out = run(["export", "--table", target, "--dest", f"{scratch}/exp", "--stem", "contacts"], spark)
    assert out["files"] == ["contacts-00000-of-00001.csv"]


def test_read_lines_of_a_folder_with_only_hidden_files(spark, scratch):
    root = os.path.join(scratch, "only_hidden")
    os.makedirs(root)
    with open(os.path.join(root, "_a.csv"), "wb") as f:
        f.write(b"x\ny\n")
    assert sorted(bytes(r.line) for r in read_lines(spark, root).collect()) == [b"x", b"y"]
    assert read_lines(spark, os.path.join(scratch, "missing")).count() == 0


def test_command_line_dates_and_copy_stream(spark, scratch):
    from quayside.__main__ import run

    inbox = os.path.join(scratch, "txn")
    os.makedirs(inbox)
    # Transaction lines made up for the test.
    with open(os.path.join(inbox, "t.csv"), "wb") as f:
        f.write(b"1,7,9.50,25/12/21,F\r\nshort\n")
    out = run(["normalize-dates", "--source", inbox, "--dest", f"{scratch}/clean", "--as-of", "2027-01-01"], spark)
    assert (out["lines"], out["rewritten"], out["too_few_fields"]) == (2, 1, 1)
    assert [r.value for r in spark.read.text(f"{scratch}/clean").collect()] == ["1,7,9.50,2021-12-25,F"]
    out = run(["stream-copy", "--source", inbox, "--dest", f"{scratch}/copy", "--checkpoint", f"{scratch}/ck"], spark)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/copy").collect()) == ["1,7,9.50,25/12/21,F", "short"]


def test_read_lines_keeps_unusual_names(spark, scratch):
    root = os.path.join(scratch, "names")
    os.makedirs(os.path.join(root, "a b"))
    for name in ("a b/x+y é%.csv", "a b/plain.csv"):
        with open(os.path.join(root, name), "wb") as f:
            f.write(name.encode() + b"\n")
    got = sorted((r.file_path, bytes(r.line).decode()) for r in read_lines(spark, root).collect())
    assert got == [("a b/plain.csv", "a b/plain.csv"), ("a b/x+y é%.csv", "a b/x+y é%.csv")]


def test_named_shards_with_a_requested_count(spark, scratch):
    df = spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string").coalesce(1)
    names = write_named_shards(df, f"{scratch}/n", "part", ".txt", num_shards=4)
    assert names == [f"part-{i:05d}-of-00004.txt" for i in range(4)]
    assert spark.read.text(f"{scratch}/n").count() == 50


def test_replace_with_a_database_qualified_name(spark):
    name = "default." + unique_name("t_qualified")
    df = spark.createDataFrame(ODD_CONTACTS, CONTACT_BOOK_SCHEMA)
    replace_table(spark, df, name, CONTACT_BOOK_SCHEMA)
    replace_table(spark, df, name, CONTACT_BOOK_SCHEMA)
    assert spark.table(name).count() == len(ODD_CONTACTS)


def test_command_line_transactions_and_contact_stream(spark, scratch):
    from quayside.__main__ import run

    txn = os.path.join(scratch, "txn")
    os.makedirs(txn)
    # Transaction and contact lines made up for the test.
    with open(os.path.join(txn, "t.csv"), "wb") as f:
        f.write(b"txn_id,cust_id,amount,txn_date,status\n1,7,9.50,25/12/21,PAID\n2,8,1.00\n")
    target = unique_name("cli_txn")
    out = run(["load-transactions", "--source", txn, "--target", target, "--as-of", "2027-01-01"], spark)
    assert (out["lines"], out["headers"], out["accepted"], out["too_few_fields"]) == (3, 1, 1, 1)
    contacts = os.path.join(scratch, "contacts")
    os.makedirs(contacts)
    with open(os.path.join(contacts, "_c.csv"), "wb") as f:
        f.write(b"Ana,Roy,1,Pune,MH,IN\n")
    streamed = unique_name("cli_stream")
    run(["stream-contacts", "--source", contacts, "--target", streamed, "--checkpoint", f"{scratch}/ck"], spark)
    assert [tuple(r) for r in spark.table(streamed).collect()] == [("Ana", "Roy", 1, "Pune", "MH", "IN")]
