"""Tables that change: versions, partitions, merges, retries and streams of files, on rows made up for the tests."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.merge import count_differences, newest_by
from quayside.plans.contact_book import merge_contacts, reconcile_contacts
from quayside.plans.contacts import CONTACTS_A, CONTACTS_B, load_lines
from quayside.plans.delimited import layout_of, load_delimited
from quayside.plans.monthly import publish_months, quoted_fields
from quayside.plans.protect import CONTACT_BOOK_SCHEMA
from quayside.plans.transactions import normalize_date_fields, normalize_dates
from quayside.session import unique_name
from quayside.sinks.files import read_csv_export, write_csv, write_lines
from quayside.sinks.tables import append_table, partition_text, replace_table
from quayside.sinks.versions import clear_versions, restore_version, table_versions
from quayside.streaming.files import stream_rewrite_files


def rows_of(spark, name: str) -> list[tuple]:
    return sorted(map(tuple, spark.table(name).collect()), key=repr)


def texts(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def failing(df, column: str):
    return df.withColumn(column, F.when(F.col(column).isNotNull(), F.raise_error(F.lit("boom"))).otherwise(F.col(column)).cast("string"))


def folders(spark, name: str) -> list[str]:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    return [f for f in os.listdir(warehouse) if f.startswith(name)]


def test_versions_come_back_and_are_cleared(spark):
    name = unique_name("t_versions")
    for values in (["1"], ["2", "2"], []):
        replace_table(spark, texts(spark, *values), name)
    versions = table_versions(spark, name)
    assert [v.number for v in versions] == [1, 2, 3] and versions[0].replaced_at <= versions[1].replaced_at and versions[2].replaced_at is None
    assert rows_of(spark, versions[0].table) == [("1",)]
    assert clear_versions(spark, name, [1]) == [1] and len(folders(spark, name)) == 2
    restore_version(spark, name, 2)
    restore_version(spark, name, 2)  # current: nothing to do
    assert rows_of(spark, name) == [("2",), ("2",)]
    for missing in (1, 9):
        with pytest.raises(ValueError, match=f"no earlier version {missing}"):
            restore_version(spark, name, missing)
        with pytest.raises(ValueError, match=f"no earlier version {missing}"):
            clear_versions(spark, name, [missing])
    restore_version(spark, name, 3)
    assert rows_of(spark, name) == []
    restore_version(spark, name, 2)
    append_table(spark, texts(spark, "3"), name)
    clear_versions(spark, name)
    assert rows_of(spark, name) == [("2",), ("2",), ("3",)] and len(folders(spark, name)) == 1


def test_old_versions_can_be_kept_by_number(spark):
    name = unique_name("t_kept")
    for i in range(5):
        replace_table(spark, texts(spark, str(i)), name)
    assert clear_versions(spark, name, keep_last=1) == [1, 2, 3]
    assert [v.number for v in table_versions(spark, name)] == [4, 5]


def test_the_name_of_a_dropped_table_is_free(spark):
    name = unique_name("t_dropped")
    for values in ("a", "b"):
        replace_table(spark, texts(spark, values), name)
    spark.sql(f"DROP TABLE {name}")
    for values in ("c", "d"):
        replace_table(spark, texts(spark, values), name)
    assert rows_of(spark, name) == [("d",)]


def test_tables_of_others_are_never_dropped(spark):
    name = unique_name("t_foreign")
    replace_table(spark, texts(spark, "a"), name)
    texts(spark, "mine").write.saveAsTable(f"{name}_version_1")
    with pytest.raises(ValueError, match="stands where"):
        replace_table(spark, texts(spark, "b"), name)
    clear_versions(spark, name)
    assert rows_of(spark, name) == [("a",)] and rows_of(spark, f"{name}_version_1") == [("mine",)]


COUNTRIES = ["IN", "in", " IN", "007", "", None, "a/b=ç%", "x" * 300, "null", "IN"]


def test_partitions_are_replaced_as_one(spark):
    name = unique_name("t_parts")
    table = lambda values: texts(spark, *values).withColumn("part", partition_text(F.col("v")))
    replace_table(spark, table(["gone", "IN"]), name, partition_by=["part"])
    for _ in range(2):
        replace_table(spark, table(COUNTRIES), name)
    expected = sorted(((c,) for c in COUNTRIES), key=repr)
    assert sorted(map(tuple, spark.table(name).select("v").collect()), key=repr) == expected
    with pytest.raises(Exception, match="boom"):
        replace_table(spark, failing(table(["IN", "new"]), "v"), name)
    assert sorted(map(tuple, spark.table(name).select("v").collect()), key=repr) == expected
    plan = spark.table(name).where("part = '=IN'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan
    raw = unique_name("t_raw_parts")
    with pytest.raises(Exception, match="an empty v can't name a partition"):
        replace_table(spark, texts(spark, "a", "").withColumn("n", F.lit(1)), raw, partition_by=["v"])


def contact_lines(spark):
    a, b = "landing/contacts/a/f.csv", "landing/contacts/b/f.csv"
    day = lambda d: f"2026-01-{d:02d}"
    rows = [
        (a, 1, day(1), CONTACTS_A.header), (a, 2, day(1), "Ana,Roy,1,Pune,MH,IN"), (a, 3, day(1), "Ana,New,1,Pune"), (a, 4, day(1), "No,Phone"),
        (b, 2, day(1), "Bob,Late,1,,"), (b, 3, day(2), "Cy,X,+2,Agra,UP,IN"), (b, 3, day(2), "Cy,X,+2,Agra,UP,IN"), (b, 4, day(3), "Bad,Row,n/a"), (b, 1, day(3), CONTACTS_B.header),
    ]
    return spark.createDataFrame(rows, "file_path string, line_no long, landed_at string, value string").withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_merging_replaces_by_number_once(spark):
    name = unique_name("t_merge")
    old = [("Old", "One", 1, "x", "y", "z"), ("Old", "One", 1, "x", "y", "z"), ("Keep", None, 5, "", None, None), (None,) * 6, (None,) * 6]
    replace_table(spark, spark.createDataFrame(old, CONTACT_BOOK_SCHEMA), name, CONTACT_BOOK_SCHEMA)
    expected = sorted([*old[2:], ("Bob", "Late", 1, None, None, None), ("Cy", "X", 2, "Agra", "UP", "IN")], key=repr)
    for _ in range(2):
        merge_contacts(spark, contact_lines(spark), name)
        assert rows_of(spark, name) == expected
        assert Counter(r.reason for r in spark.table(f"{name}_quarantine").collect()) == {"no_number": 1, "bad_integer": 1}
    broken = contact_lines(spark).withColumn("value", F.when(F.col("line_no") == 3, F.raise_error(F.lit("boom")).cast("string")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="boom"):
        merge_contacts(spark, broken, name)
    assert rows_of(spark, name) == expected


def test_reconciling_a_loaded_table_finds_nothing(spark):
    name = unique_name("t_reconcile")
    lines = contact_lines(spark).where("file_path like '%/b/%'")
    load_lines(spark, lines, CONTACTS_B, name)
    assert reconcile_contacts(spark.table(name), lines).collect() == []
    less = spark.table(name).dropDuplicates().unionByName(spark.createDataFrame([(None, "", None, None, None, None)], CONTACT_BOOK_SCHEMA))
    got = {(r.first_name, r.second_name): (r.table_rows, r.file_rows) for r in reconcile_contacts(less, lines).collect()}
    assert got == {("Cy", "X"): (1, 2), (None, ""): (1, 0)}


def test_newest_row_and_differences(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, None), (None, 3, "n")], "key string, at int, v string")
    assert sorted(map(tuple, newest_by(df, ["key"], ["at"]).collect()), key=repr) == [("k", 2, "b"), (None, 3, "n")]
    assert count_differences(df, df).collect() == []


def test_failed_appends_leave_no_rejects_behind(spark, scratch):
    name = unique_name("t_retry")
    lines = spark.createDataFrame([("f", 1, "a,b,1"), ("f", 2, "a,b,bad")], "file_path string, line_no long, value string")
    spark.sql(f"CREATE TABLE {name} (other int) USING parquet")
    for _ in range(2):
        with pytest.raises(ValueError, match="columns"):
            load_lines(spark, lines, CONTACTS_A, name, mode="append")
    assert not spark.catalog.tableExists(f"{name}_quarantine")
    spark.sql(f"DROP TABLE {name}")
    load_lines(spark, lines, CONTACTS_A, name, mode="append")
    assert spark.table(f"{name}_quarantine").count() == spark.table(name).count() == 1
    # A destination that is a file can't take lines.
    with open(f"{scratch}/taken", "w") as f:
        f.write("x")
    with pytest.raises(Exception):
        normalize_dates(spark, lines, f"{scratch}/taken", as_of="2027-01-01", quarantine=f"{scratch}/rejects")
    assert not os.path.exists(f"{scratch}/rejects")


def test_a_layout_given_at_run_time_equals_the_fixed_one(spark):
    fixed, free = unique_name("t_fixed"), unique_name("t_free")
    lines = contact_lines(spark).where("file_path like '%/a/%'")
    load_lines(spark, lines, CONTACTS_A, fixed)
    load_delimited(spark, lines, free, CONTACTS_A.header, {"phone_no": "bigint"}, CONTACTS_A.names)
    assert spark.table(free).schema == spark.table(fixed).schema and rows_of(spark, free) == rows_of(spark, fixed)
    clashing = unique_name("t_clash")
    load_delimited(spark, texts(spark, "status,value,file_path", "1,b", "x,y", "2,,,,", "3,a,b,c").toDF("value"), clashing, "status,value,file_path", {"status": "int"})
    assert rows_of(spark, clashing) == [(1, "b", None), (2, None, None)]
    for header, types in (("a,b", {"c": "int"}), ("a,a", {}), ("a,,b", {})):
        with pytest.raises(ValueError):
            layout_of(header, types)


def test_dates_at_any_of_several_fields(spark, scratch):
    lines = ['7,8,"1,234.50",31/02/21,PAID,,', "1,2,3,5/1/21,5/1/21,x", "1,2,3,5/1/21", "1,2,3", "", ",,,,", "a,b,c,,5/1/21"]
    df = texts(spark, *lines).toDF("value")
    expected = ['7,8,"1,234.50",2021-03-03,PAID', "1,2,3,2021-01-05,2021-01-05,x", "1,2,3,2021-01-05", "a,b,c,,2021-01-05"]
    for i, positions in enumerate(([3, 4], [4, 3, 3])):
        report = normalize_date_fields(spark, df, f"{scratch}/{i}", positions, as_of="2027-01-01")
        assert sorted(r.value for r in spark.read.text(f"{scratch}/{i}").collect()) == sorted(expected)
        assert report.counts == {"lines": 7, "rewritten": 4, "too_few_fields": 3}
        assert spark.read.parquet(report.quarantine).count() == 3
    normalize_date_fields(spark, spark.read.text(f"{scratch}/0"), f"{scratch}/again", [3, 4], as_of="2027-01-01")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/again").collect()) == sorted(expected)


def test_quotes_protect_commas_where_they_should(spark):
    lines = ['1,"a,b",c', 'x"1,2', '"",,', "\x02a,\x02b\x02", '"\x02a,\x02",z', ",,", ""]
    got = [r.f for r in texts(spark, *lines).select(quoted_fields(F.col("v")).alias("f")).collect()]
    assert got == [["1", "a,b", "c"], ["x1,2"], [], ["\x02a", "\x02b\x02"], ["\x02a,\x02", "z"], [], [""]]


def test_months_published_again_stay_the_same(spark):
    name = unique_name("t_months")
    line = "t{0},c,1.00,{1},PAID,web"
    first = [("f", 1, "2026-01-01", line.format(1, "05/01/21")), ("f", 2, "2026-01-01", line.format(2, "n/a")), ("f", 3, "2026-01-01", "x,y")]
    later = [(f, n, "2026-02-01", v) for f, n, _, v in first]
    moved = [("f", 1, "2026-03-01", line.format(1, "05/02/21"))]
    seen = []
    for rows in (first, first + later, first + later + moved):
        df = spark.createDataFrame(rows, "file_path string, line_no long, landed_at string, value string")
        publish_months(spark, df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")), name, as_of="2027-01-01")
        seen.append(sorted(map(tuple, spark.table(name).select("line_no", "month").collect())))
        assert spark.table(f"{name}_quarantine").count() == 1
    assert seen == [[(1, "2021-01"), (2, None)], [(1, "2021-01"), (2, None)], [(1, "2021-02"), (2, None)]]
    month = {os.path.basename(os.path.dirname(f)) for f in spark.table(name).inputFiles()}
    assert month == {"month=2021-02", "month=__HIVE_DEFAULT_PARTITION__"}


def test_files_are_dated_as_they_land(spark, scratch):
    landing, dest, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"
    os.makedirs(f"{landing}/_sub")

    def land(name: str, data: bytes, age: int = 0) -> None:
        with open(f"{scratch}/part", "wb") as f:
            f.write(data)
        os.utime(f"{scratch}/part", (1.7e9 - age, 1.7e9 - age))
        os.rename(f"{scratch}/part", f"{landing}/{name}")

    def caught_up() -> Counter:
        stream_rewrite_files(spark, landing, dest, checkpoint, as_of="2027-01-01").awaitTermination()
        return Counter(bytes(r[0]) for r in spark.read.text(dest).select(F.col("value").cast("binary")).collect())

    land("a.csv", b"\xef\xbb\xbf1,2,3,31/02/21,\xe9,,\r\nshort\n1,2,3,x\r\n")
    land("_b.csv", b"h,2,3,5/1/21\xff\nh,2\n")
    first = Counter([b"1,2,3,2021-03-03,\xe9", b"1,2,3,x", b"h,2,3,2021-01-05"])
    assert caught_up() == first
    land("old.csv.gz", gzip.compress(b"1,2,3,x\n"), age=10**8)
    land("_sub/.late.csv", b"h,2,3,x", age=10**8)
    land("empty.csv", b"")
    assert caught_up() == first + Counter([b"1,2,3,x", b"h,2,3,x"])
    assert caught_up() == first + Counter([b"1,2,3,x", b"h,2,3,x"])
    assert sorted(r.value for r in spark.read.parquet(f"{dest}_quarantine").collect()) == ["h,2", "short"]


def test_marks_at_the_start_of_files_survive(spark, scratch):
    values = ["\ufeffa", "\ufeff\ufeffb", "\ufeff", "c"]
    for i, most in enumerate((None, 1)):
        write_lines(texts(spark, *values).coalesce(1), f"{scratch}/{i}", "v", max_records_per_file=most)
        assert sorted(r.value for r in spark.read.text(f"{scratch}/{i}").collect()) == sorted(values)


def test_every_text_comes_back_from_csv(spark, scratch):
    df = spark.createDataFrame([(v, 1) for v in ["\uffff", "\uffff\uffff", "", None, "a\uffff", "\uffffa", '"', "\n"]], "v string, n int")
    write_csv(df, f"{scratch}/csv")
    assert Counter(map(tuple, read_csv_export(spark, f"{scratch}/csv", df.schema).collect())) == Counter(map(tuple, df.collect()))


def test_command_line_loads_and_restores(spark, scratch):
    from quayside.__main__ import run

    os.makedirs(f"{scratch}/in")
    target = unique_name("cli_any")
    load = ["load", "--source", f"{scratch}/in", "--target", target, "--header", "sku,amount", "--types", "amount=bigint"]
    for text in ("sku,amount\na,1\nb,x\n", "sku,amount\nc,3\n"):
        with open(f"{scratch}/in/f.csv", "w") as f:
            f.write(text)
        assert run(load, spark)["accepted"] == 1
    assert rows_of(spark, target) == [("c", 3)]
    out = run(["versions", "--table", target, "--restore", "1"], spark)
    assert [v["number"] for v in out["versions"]] == [1, 2] and rows_of(spark, target) == [("a", 1)]
    assert run(["versions", "--table", target, "--keep-last", "0"], spark)["cleared"] == [2]
    contact_lines(spark).write.parquet(f"{scratch}/lines")
    book = unique_name("cli_book")
    replace_table(spark, spark.createDataFrame([], CONTACT_BOOK_SCHEMA), book, CONTACT_BOOK_SCHEMA)
    assert run(["merge-contacts", "--source", f"{scratch}/lines", "--target", book], spark)["rows"] == 2
    months = run(["publish-months", "--source", f"{scratch}/lines", "--target", unique_name("cli_months"), "--as-of", "2027-01-01"], spark)
    assert os.path.isdir(months["folder"].removeprefix("file:"))
