"""Prepare a corpus for training: filter, remove copies, mix and encode.

Each stage takes the documents that the one before it kept, judges them anew
and returns documents of the same columns; the last returns token ids. ``run``
writes every stage's result to the shared work folder and reads it again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, jaccard, mixing, quality, repeats
from quayside.llm.stages import WORD, staged, table


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for those whose key is in ``keys``; any column names may occur."""
    whole = docs.select(F.struct("*").alias("document"), _key().alias("key"))
    return whole.join(keys.select(F.col("key").alias("other")).hint("shuffle_hash"), F.col("key") == F.col("other"), "left_anti").select("document.*")


def _key() -> Column:
    """Tells rows apart, but for those that agree in ``doc_id`` and ``text``."""
    return F.xxhash64("doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects.

    A null or empty text has too few words and goes. Repeated rows share their
    verdict, and so do rows with a null ``doc_id`` only if their texts agree.
    """
    verdicts = quality.judge_documents(docs, table(spark, sf_dir, "labels"))
    return _without(docs, verdicts.where(~F.col("kept")).select(F.col("document").alias("key")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similar ones: that with the lowest ``doc_id``, at a tie any one of them.

    Texts without words are like nothing and stay, repeated ones too. A null
    ``doc_id`` comes after all others.
    """
    keys = staged(docs.select(_key().alias("key"), F.col("doc_id").alias("id"), F.coalesce(F.col("text").rlike(WORD), F.lit(False)).alias("words")), "keys")
    groups = jaccard.similar_groups(docs.select(_key().alias("doc_id"), "text"), width=5, similarity=80)
    groups = staged(groups.where("n_shingles > 0").select(F.col("doc_id").alias("key"), "component_id").distinct(), "groups")
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = groups.join(keys.where("words").distinct(), "key").groupBy("component_id").agg(F.min(order)["key"].alias("first"))
    kept = _without(docs, groups.join(first, "component_id").where("key != first").select("key"))
    if keys.where("words").groupBy("key").count().where("count > 1").isEmpty():
        return kept
    # Rows that agree in key and text are copies too, unless they have no words.
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    return kept.where(has_words).dropDuplicates(["doc_id", "text"]).unionByName(kept.where(~has_words))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere; characters cut in part go whole.

    A null text stays null, and a text that repeats elsewhere in full is left empty.
    """
    names = [f"c{i}" if c not in ("doc_id", "text") else c for i, c in enumerate(docs.columns)]
    done = repeats.without_repeats(docs.toDF(*names), whole_characters=True)
    return done.select(*[F.col(n).cast("string") if n == "text" else n for n in names]).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares, documents repeated as needed.

    Documents without a source are a source of their own. Null and empty texts
    have no words to count; they are repeated as often as their source is in whole.
    """
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; control strings in texts are encoded as text, and null and empty texts have no ids."""
    return bpe.encode(docs, bpe.read_vocabulary(), control=False)


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", drop_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
