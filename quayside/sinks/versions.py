"""Earlier versions of replaced tables: list them, bring one back, clear them out.

Every replacement leaves the rows before it where they are and gives them a name
in the catalog: version 3 of ``contacts`` is the table ``contacts_version_3``,
which can be queried like any other. Rows change hands by pointing tables at
folders, never by copying. Which version is current shows in the name of the
table's folder, so switching versions is one change in the catalog.

Clearing out drops such tables, and the catalog frees their storage. A table
without this module's mark is never dropped. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from quayside.fs import HadoopFS

MARK, REPLACED = "quayside.version_of", "quayside.replaced_at"
_FOLDER = re.compile(r"__rows_(\d+)_[0-9a-f]{12}$")


class TableVersion(NamedTuple):
    number: int
    replaced_at: dt.datetime | None  # None for the current rows
    table: str
    folder: str


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)} AS JSON").first()[0])


def point(spark: SparkSession, name: str, folder: str) -> None:
    """Let ``name`` hold the rows in ``folder``."""
    spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION {_text(folder)}")
    spark.catalog.refreshTable(name.replace("`", ""))


def catalog_keeps_partitions(spark: SparkSession, name: str) -> bool:
    try:
        spark.sql(f"SHOW PARTITIONS {quoted(name)}")
    except Exception as err:
        if "not stored in the" in str(err):
            return False
        raise
    return True


def _numbers(spark: SparkSession, name: str) -> list[int]:
    """Numbers for which a version table of ``name`` exists."""
    *database, plain = name.replace("`", "").split(".")
    inside = f" IN {quoted('.'.join(database))}" if database else ""
    found = spark.sql(f"SHOW TABLES{inside} LIKE {_text(plain + '_version_*')}").collect()
    names = [re.fullmatch(re.escape(plain.lower()) + r"_version_(\d+)", r.tableName.lower()) for r in found]
    return sorted(int(m[1]) for m in names if m)


def _number(folder: str) -> int:
    """The version whose rows lie in ``folder``; rows that this library didn't write are the first."""
    found = _FOLDER.search(folder.rstrip("/"))
    return int(found[1]) if found else 1


def new_folder(spark: SparkSession, name: str, beside: str, has_rows: bool = True) -> str:
    """A folder for the next version of ``name``; the folders of all versions lie side by side.

    ``has_rows`` tells that the folder ``beside`` holds a version too.
    """
    base = re.sub(r"__rows_[0-9a-f_]+$", "", beside.rstrip("/"))
    taken = max([*_numbers(spark, name), _number(beside) if has_rows else 0])
    return f"{base}__rows_{taken + 1}_{uuid.uuid4().hex[:12]}"


def keep(spark: SparkSession, name: str, folder: str) -> None:
    """Give the rows of ``name`` in ``folder`` the name of their version."""
    version = f"{name.replace('`', '')}_version_{_number(folder)}"
    if spark.catalog.tableExists(version):
        held = describe(spark, version)["location"].rstrip("/")
        if held == folder.rstrip("/"):
            return  # a run that was cut off had come this far
        raise ValueError(f"table {version} stands where the replaced rows of {name} should go")
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    plain = name.replace("`", "")
    spark.sql(f"CREATE TABLE {quoted(version)} LIKE {quoted(name)} TBLPROPERTIES ({_text(MARK)} = {_text(plain)}, {_text(REPLACED)} = {_text(now)})")
    made = describe(spark, version)["location"]
    point(spark, version, folder)
    HadoopFS(spark, made).delete_own(made)


def table_versions(spark: SparkSession, name: str) -> list[TableVersion]:
    """All versions of ``name`` by number: the current one, and those that it replaced with the time of that."""
    plain = name.replace("`", "")
    current = describe(spark, name)["location"].rstrip("/")
    out = [TableVersion(_number(current), None, plain, current)]
    for number in _numbers(spark, name):
        version = f"{plain}_version_{number}"
        about = describe(spark, version)
        properties = about.get("table_properties", {})
        folder = about["location"].rstrip("/")
        if properties.get(MARK) == plain and folder != current:
            out.append(TableVersion(number, dt.datetime.fromisoformat(properties[REPLACED]), version, folder))
    return sorted(out)


def _earlier(spark: SparkSession, name: str, number: int) -> TableVersion:
    for version in table_versions(spark, name):
        if version.number == number and version.replaced_at:
            return version
    raise ValueError(f"table {name} has no earlier version {number}")


def restore_version(spark: SparkSession, name: str, number: int) -> None:
    """Make version ``number`` the rows of ``name`` again; the rows until now become an earlier version.

    Asking for the current version changes nothing. A version that was cleared
    out or never was is an error and leaves the table as it is.
    """
    current = describe(spark, name)["location"].rstrip("/")
    if _number(current) == number:
        return
    version = _earlier(spark, name, number)
    keep(spark, name, current)
    point(spark, name, version.folder)
    # The version's own name lets go of the rows before it is dropped.
    empty = f"{version.folder}__left_{uuid.uuid4().hex[:12]}"
    HadoopFS(spark, empty).mkdirs(empty)
    point(spark, version.table, empty)
    spark.sql(f"DROP TABLE {quoted(version.table)}")


def clear_versions(spark: SparkSession, name: str, numbers: list[int] | None = None, keep_last: int = 0, before: dt.datetime | None = None) -> list[int]:
    """Drop earlier versions of ``name`` with their rows; returns their numbers.

    Either those in ``numbers``, or all but the ``keep_last`` newest that were
    replaced ``before`` a time. The current rows always stay.
    """
    if numbers is not None:
        chosen = [_earlier(spark, name, n) for n in numbers]
    else:
        replaced = sorted((v for v in table_versions(spark, name) if v.replaced_at), key=lambda v: v.replaced_at)
        chosen = [v for v in replaced[: len(replaced) - keep_last] if before is None or v.replaced_at < before]
    for version in chosen:
        spark.sql(f"DROP TABLE {quoted(version.table)}")
    return [v.number for v in chosen]
