"""Document quality rules whose cutoffs carry a statistical guarantee.

Each rule compares one measure of a document (say, the share of symbols)
with a cutoff. Cutoffs are chosen per stratum from labelled documents: the
rules are tightened together in a fixed order for as long as an exact binomial
test shows that all of them reject at most a stated share of good documents.

Cases: a null or empty text has no words and fails the base rules. A null
stratum is a stratum of its own. A stratum with too few labelled documents
for the loosest cutoffs to pass their test gets none, so its documents are
judged by the base rules alone. Repeated documents are judged alike. An empty table
gives an empty result. Columns of the input whose names clash with the
measures are left out of the measures' computation and of the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.stages import WORD, bind, staged, table, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Shares (of a document's word characters, words or lines) tried as cutoffs.
CUTOFFS = (0.02, 0.04, 0.06, 0.08, 0.1, 0.125, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
#: Every rule is a measure that good documents keep low, with a share that is usual in prose.
USUAL = {"symbol_share": 0.005, "punctuation_share": 0.04, "capital_share": 0.04, "repeat_share": 0.05, "dup_line_share": 0.1}
RULES = tuple(USUAL)


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in the array."""

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(s, lambda x, i: (F.get(s, i - 1)["g"] == x["g"]) | (F.get(s, i + 1)["g"] == x["g"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            gaps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)

        found = bind(bind(ordered, repeats), total)
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(found)

    grams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(bind(grams, covered))


def measures(text: Column) -> Column:
    """The counts of one text as a struct of longs."""
    whole = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern)).cast("long")

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"))

    lines = bind(F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)), of_lines)

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            lines.alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            count(r"[!-/:-@\[-`{-~]").alias("n_punctuation"),
            count(r"[A-Z\x{C0}-\x{DE}]").alias("n_capitals"),
        )

    return bind(words_of(text), of_words)


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """``key``, ``document`` (tells texts of one key apart), ``stratum``, the counts and the measure of every rule for each document."""
    document = F.xxhash64(F.col(key), F.col(text)).alias("document")
    m = docs.select(F.col(key).alias("doc_id"), document, F.col(stratum).cast("string").alias("stratum"), measures(F.col(text)).alias("m"))
    # An explicit array element keeps the counts from being computed once per column that reads them.
    m = m.select("doc_id", "document", "stratum", F.explode(F.array("m")).alias("m")).select(
        "doc_id", "document", "stratum", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.dup").alias("n_dup_lines"),
        "m.n_repeat_words", F.col("m.lines.n").alias("n_lines"), "m.n_punctuation", "m.n_capitals",
    )
    share = lambda part, of: F.col(part) / F.greatest(F.col(of), F.lit(1))
    return m.select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_punctuation", "word_chars").alias("punctuation_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Log of the probability of at most ``k`` successes in ``n`` trials of chance ``p``.

    The terms follow from one another in log space, so large ``n`` do not underflow.
    """
    first = n * F.log(F.lit(1 - p))
    odds = F.log(F.lit(p / (1 - p)))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(acc["total"], term)
        return F.struct(term.alias("term"), (top + F.log(F.exp(acc["total"] - top) + F.exp(term - top))).alias("total"))

    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("total"))
    steps = F.filter(F.sequence(F.lit(0).cast("long"), k.cast("long")), lambda i: i > 0)
    return F.aggregate(steps, start, add, lambda acc: acc["total"])


def tightenings(rules: Sequence[str], cutoffs: Sequence[float]) -> list[tuple[str, float]]:
    """Every rule and cutoff, those farthest above what is usual in prose first."""
    return sorted(((r, float(c)) for r in rules for c in cutoffs), key=lambda t: -t[1] / USUAL[t[0]])


def select_cutoffs(
    labelled: DataFrame,
    rules: Sequence[str] = RULES,
    cutoffs: Sequence[float] = CUTOFFS,
    max_false_rejections: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """One row per stratum with the chosen cutoff of each rule (null: the rule is not used).

    ``labelled`` has ``stratum``, the measures and ``good`` (boolean). Each
    step of ``tightenings`` adds or lowers one cutoff, and all cutoffs so far
    are tested together. Testing ends at the first failure. As the order is
    fixed beforehand, no correction for the number of steps is needed: with
    probability 1 - ``error`` the rules of no stratum reject more than
    ``max_false_rejections`` of its good documents. Only strata with enough
    good documents to pass any test share ``error``. Of the steps that passed,
    the one that rejects most bad documents is taken, each good one it rejects
    counting against ten bad.
    """
    steps = tightenings(rules, cutoffs)
    # Cutoffs only get tighter, so a document is rejected from one step on.
    step = F.coalesce(*[F.when(F.col(r) > c, F.lit(i)) for i, (r, c) in enumerate(steps)], F.lit(len(steps)))
    counted = labelled.select("stratum", "good", step.alias("step")).groupBy("stratum", "step").agg(F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad"))
    stratum = Window.partitionBy("stratum")
    so_far = stratum.orderBy("step")
    known = counted.select("stratum", "step", F.sum("good").over(stratum).alias("n"), F.sum("good").over(so_far).alias("k"), F.sum("bad").over(so_far).alias("bad"))
    enough = F.col("n") * math.log(1 - max_false_rejections) <= math.log(error)
    n_strata = F.size(F.collect_set(F.when(enough, F.coalesce("stratum", F.lit("\0")))).over(Window.partitionBy()))
    # A count above the expected one can't pass; leaving it out keeps the sums short.
    unsafe = F.when(~enough | (F.col("k") > max_false_rejections * F.col("n")), True).otherwise(
        binomial_tail(F.col("k"), F.col("n"), max_false_rejections) > F.log(error / F.greatest("n_strata", F.lit(1)))
    )
    # Steps that reject no further document have the result of the one before.
    tested = known.withColumn("n_strata", n_strata).withColumn("unsafe", unsafe).withColumn("stopped", F.max("unsafe").over(so_far))
    gain = F.col("bad") - 10 * F.col("k")
    picked = tested.where(~F.col("stopped") & (gain > 0)).groupBy("stratum").agg(F.max_by("step", F.struct(gain, -F.col("step"))).alias("step"))
    lowest = lambda rule: F.coalesce(*[F.when(F.col("step") >= i, c) for i, (r, c) in reversed([*enumerate(steps)]) if r == rule])
    return picked.select("stratum", *[lowest(r).alias(f"{r}_cutoff") for r in rules])


def judged(measures_: DataFrame, cutoffs: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """``measures_`` with ``kept``: false if the base rules or any cutoff of the stratum reject."""
    c = cutoffs.withColumnRenamed("stratum", "cutoff_stratum")
    joined = measures_.join(c, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left").drop("cutoff_stratum")
    rejected = F.lit(False)
    for r in rules:
        rejected = rejected | F.coalesce(F.col(r) > F.col(f"{r}_cutoff"), F.lit(False))
    return joined.withColumn("kept", ~(F.col("base_failed") | rejected))


def judge_documents(docs: DataFrame, labels: DataFrame, **options: Mapping) -> DataFrame:
    """Every document of ``docs`` with its counts, measures, cutoffs and verdict.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad; null: ignored).
    """
    m = staged(measured(docs), "quality-measures")
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    # What the base rules reject says nothing about the cutoffs.
    return judged(m, select_cutoffs(m.where(~F.col("base_failed")).join(marks, "doc_id"), **options))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, learnt from the labelled ones."""
    done = judge_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return done.select(*first, "stratum", *RULES, *[f"{r}_cutoff" for r in RULES])
