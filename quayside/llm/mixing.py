"""Mix the sources of a corpus to target weights.

Every source gets a share of the mix by weight, but at most a stated number
of epochs of its own words; what a clamped source leaves is shared out again
by weight until no source is above its limit. A source's share is then taken
as whole repetitions of all its documents plus a seeded part of them: the
documents first in a hashed order, the last of them cut at a word, so that
every source meets its target to the word.

Cases: a null text has no words and is taken with none; a null source is a
source of its own, the last in order. Rows with equal keys are taken alike.
An empty table gives an empty result. Sources without words get nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.stages import WORD, staged, table



#: Plans of up to so many sources (some MB) go to every task as a whole.
FEW_SOURCES = 50_000


def _order(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """Key, source, size in words and hashed place of every document."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), _order(F.col("doc_id"), seed).alias("place"))


def water_filled(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, which sum to ``share`` of all words.

    In the order of limit by weight the clamped sources come first, so one
    running sum finds the level at which sharing out again and again ends.
    """
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    w = sources.withColumn("limit", epochs * F.col("source_size"))
    w = w.withColumn("total", share * F.sum("source_size").over(everything))
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    w = w.withColumn("level", (F.col("total") - before) / weight_left)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return w.select("source", "source_size", "weight", target.alias("target"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """One row per source: its target, whole repetitions, and where the partial repetition ends.

    Weights go to the sources by code point, null last, and repeat. Documents
    whose place lies before ``cut_place`` are repeated once more; those at it
    take ``cut_share`` of their words.
    """
    # The top 12 bits of the place: cells are summed before single documents are ordered.
    cell = F.shiftright(F.col("place"), 52)
    cells = sizes.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("words"))
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", weight)
    plan = water_filled(sources, share, epochs)
    size = F.greatest(F.col("source_size"), F.lit(1))
    plan = plan.withColumn("whole", F.floor(F.col("target") / size)).withColumn("part", F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size"))
    plan = staged(plan, "mix-plan")

    run = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = plan.select(F.col("source").alias("s"), "part")
    upto = cells.join(p, F.col("source").eqNullSafe(F.col("s"))).withColumn("upto", F.sum("words").over(run))
    # The first cell in which the partial repetition ends.
    edge = upto.where((F.col("upto") >= F.col("part")) & (F.col("upto") - F.col("words") < F.col("part")))
    edge = edge.select("s", F.col("cell").alias("c"), (F.col("part") - F.col("upto") + F.col("words")).alias("rest"))
    near = sizes.join(edge, F.col("source").eqNullSafe(F.col("s")) & (cell == F.col("c")))
    near = near.groupBy("s", "rest", "place").agg(F.sum("size").alias("words"))
    last = Window.partitionBy("s").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("upto", F.sum("words").over(last))
    near = near.where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
    cut = near.select("s", F.col("place").alias("cut_place"), ((F.col("rest") - F.col("upto") + F.col("words")) / F.col("words")).alias("cut_share"))
    return staged(plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "part"), "mix-plan")


def planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with source, size and place) joined to the plan, with ``taken`` words."""
    p = plan.withColumnRenamed("source", "plan_source")
    if plan.count() <= FEW_SOURCES:
        p = F.broadcast(p)  # else the documents would be dealt out by source, a frequent one to a single task
    partial = F.when(F.col("place") < F.col("cut_place"), F.col("size")).when(
        F.col("place") == F.col("cut_place"), F.round(F.col("size") * F.col("cut_share")).cast("long")
    )
    out = docs.join(p, F.col("source").cast("string").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")
    return out.withColumn("partial", F.coalesce(partial, F.lit(0).cast("long"))).withColumn("taken", F.col("whole") * F.col("size") + F.col("partial"))


def mix(docs: DataFrame, seed: int = 0, **plan_options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each repetition of a document.

    A document that the mix takes in part is cut after its last taken word.
    """
    columns = docs.columns
    plan = mixing_plan(staged(sized(docs, seed), "mix-sizes"), **plan_options)
    # A struct keeps the columns of documents apart from those of the plan.
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), _order(F.col("doc_id"), seed).alias("place"))
    rows = planned(rows, plan)
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    head = F.array_join(F.slice(pieces, F.lit(1), F.col("partial").cast("int")), "")
    full = F.array_repeat(F.col("doc.text"), (F.col("whole") + F.when((F.col("partial") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)).cast("int"))
    cut = F.when((F.col("partial") > 0) & (F.col("partial") < F.col("size")), F.array(head)).otherwise(F.array().cast("array<string>"))
    rows = rows.select("doc", F.explode(F.concat(full, cut)).alias("mixed_text"))
    return rows.select(*[(F.col("mixed_text") if c == "text" else F.col("doc")[c]).alias(c) for c in columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    sizes = staged(sized(table(spark, tables_dir, "documents"), 0), "mix-sizes")
    return planned(sizes, mixing_plan(sizes)).select("doc_id", "size", "source_size", "target", "taken", "source")
