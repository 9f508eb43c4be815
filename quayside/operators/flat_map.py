"""User functions that emit zero, one or many rows per input row.

``flat_map_rows`` takes a function from Columns to a Spark generator
(``explode``, ``posexplode``, ``inline`` ...) built from built-ins, plus an
optional predicate on the generated rows, so the work stays in generated
JVM code. ``flat_map_rows_python`` runs arbitrary Python per row for logic
that built-ins cannot express; rows travel to Python in Arrow batches,
which is slower but behaves the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_map_rows(
    df: DataFrame,
    fn: Callable[..., Column],
    inputs: list[str],
    keep: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Apply ``fn(*input_columns)``, a generator Column, and emit its rows.

    Output columns: ``keep`` followed by the generator's columns (name them
    with ``.alias``). ``where`` keeps only generated rows for which it holds;
    Spark cannot push it below the generator, so each input is expanded once.
    """
    out = df.select(*(keep or []), fn(*[F.col(c) for c in inputs]))
    return out.filter(where) if where is not None else out


def flat_map_rows_python(
    df: DataFrame,
    fn: Callable[..., Iterable[tuple]],
    inputs: list[str],
    out_schema: T.StructType,
    keep: list[str] | None = None,
) -> DataFrame:
    """Apply a Python ``fn(*input_values) -> iterable of tuples`` per row.

    Each tuple fills ``out_schema``; ``keep`` columns are copied from the
    input row in front of them.
    """
    keep = keep or []
    in_schema = df.select(*keep).schema
    schema = T.StructType(list(in_schema.fields) + list(out_schema.fields))
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    )
    width = len(out_schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_cols = [batch.column(k).to_pylist() for k in keep]
            in_cols = [batch.column(c).to_pylist() for c in inputs]
            rows: list[list] = [[] for _ in range(len(keep) + width)]
            for r in range(batch.num_rows):
                for out in fn(*[col[r] for col in in_cols]) or ():
                    for j, col in enumerate(kept_cols):
                        rows[j].append(col[r])
                    for j, v in enumerate(out):
                        rows[len(keep) + j].append(v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(col, type=f.type) for col, f in zip(rows, arrow_schema)], schema=arrow_schema
            )

    return df.select(*keep, *[c for c in inputs if c not in keep]).mapInArrow(run, schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.BinaryType: pa.binary(),
        T.BooleanType: pa.bool_(),
        T.DoubleType: pa.float64(),
        T.DateType: pa.date32(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
    }
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported output type {dt}")


def field_positions(line: Column) -> Column:
    """Generator of ``pos int, field string`` for every comma field of a line."""
    from quayside.functions.fields import split_fields

    return F.posexplode(split_fields(line)).alias("pos", "field")


def nonempty_field() -> Column:
    """Predicate keeping generated fields that are not the empty string."""
    return F.col("field") != F.lit("")
