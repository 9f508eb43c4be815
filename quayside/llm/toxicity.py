"""Score texts for toxicity by words that resemble known insults.

Two words are alike as far as they share letter sequences, gaps allowed at a
discount (a subsequence string kernel), so inserted, dropped and changed
characters leave an insult recognisable. A support vector machine separates
words of toxic texts from those of clean ones in the space that the kernel
spans over landmark words (the Nyström method). As its decision is a sum over
shared sequences, it is kept as one weight per sequence, and a word costs the
same however many landmarks there are. Neighbouring words of one or two letters
are also scored as one word, as insults may be spelt with blanks. A text is
judged by its worst words and its length; a logistic curve turns that into a
probability.

Labels only serve to learn: words of toxic and clean texts, and the curve. Both
come from a sample of labelled texts of bounded size.

Cases: a null or empty text has no words and gets a low score. Repeated
documents score alike. If toxic or clean labelled texts are missing, every text
gets the share of toxic ones (0 without labels). An empty table gives an empty
result. Columns other than the key and the text are never part of a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.stages import sampled, staged, table

#: Characters fall into this many kinds; the first stands for a word's start.
KINDS = 64
#: Steps to the second and third letter of a sequence; every skipped letter counts as 0.6.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
DECAY = 0.6
NO_WORD = -2.0
#: Labelled texts of each class, words of each class and landmarks that are learnt from, at most.
TEXTS, WORDS, LANDMARKS = 6_000, 30_000, 300

#: Neighbouring words of one or two characters, and of one.
SHORT_WORDS, SINGLES = (re.compile(rf"(?<!\S)\S{{1,{n}}}(?:\s+\S{{1,{n}}})+(?!\S)") for n in (2, 1))
#: Joined words are scored in pieces of so many characters, begun at every so manyth.
PIECE, STRIDE = 12, 4


class Detector(NamedTuple):
    """Weight of each letter sequence, the words' bias, and the curve over a text's measures."""

    weights: np.ndarray
    bias: float
    curve: np.ndarray


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Kind of every letter or digit and the word it belongs to; each word begins with a mark."""
    codes = np.frombuffer("\n".join(["", *words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(codes == 10) - 1
    kinds = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 37).astype(np.int64)
    kinds[codes == 10] = 0
    kept = (codes == 10) | (codes >= 0xC0) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    return kinds[kept], word[kept]


def sequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word, number and weight of the letter sequences of many words, by their steps."""
    kinds, word = _letters(words)
    for one, two in STEPS:
        n = len(kinds) - one - two
        if n > 0:
            inside = np.flatnonzero(word[:n] == word[one + two :])
            yield word[inside], (kinds[inside] * KINDS + kinds[inside + one]) * KINDS + kinds[inside + one + two], DECAY ** (one + two - 2)


def _sizes(words: list[str]) -> np.ndarray:
    """The length of each word in the kernel's space, its sequences taken as different."""
    total = np.full(len(words), 1e-9)
    for word, _, weight in sequences(words):
        total += np.bincount(word, minlength=len(words)) * weight**2
    return np.sqrt(total)


def word_scores(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """The decision of the support vector machine for each word."""
    total = np.zeros(len(words))
    for word, sequence, weight in sequences(words):
        total += np.bincount(word, weights[sequence] * weight, minlength=len(words))
    return total / _sizes(words) + bias


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The normalised kernel between words and landmarks."""
    out = np.empty((len(words), len(landmarks)))
    for j, landmark in enumerate(landmarks):
        own = np.zeros(KINDS**3)
        for _, sequence, weight in sequences([landmark]):
            np.add.at(own, sequence, weight)
        out[:, j] = word_scores(words, own, 0.0) / _sizes([landmark])[0]
    return out


def fitted_words(words: list[str], toxic: np.ndarray, strength: np.ndarray) -> tuple[np.ndarray, float]:
    """Sequence weights and bias of a squared-hinge support vector machine over Nyström features."""
    bad, good = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    chosen = np.r_[bad[np.argsort(-strength[bad], kind="stable")][: LANDMARKS // 2], good[: LANDMARKS // 2]]
    landmarks = [words[i] for i in chosen]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    root = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    x = np.c_[kernel(words, landmarks) @ root, np.ones(len(words))]
    y = np.where(toxic, 1.0, -1.0)
    cost = strength / np.where(toxic, strength[toxic].sum(), strength[~toxic].sum()) * len(words) / 2
    w, ridge = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, 1.0), 1e-3]
    for _ in range(20):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(xa.T @ x[active] + np.diag(ridge), xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    shares = root @ w[:-1] / _sizes(landmarks)
    weights = np.zeros(KINDS**3)
    for word, sequence, weight in sequences(landmarks):
        np.add.at(weights, sequence, shares[word] * weight)
    return weights, float(w[-1])


def joined_words(text: str) -> set[str]:
    """Runs of short words without their blanks; long runs come in overlapping pieces."""
    runs = SHORT_WORDS.findall(text)
    joined = {"".join(run.split()) for run in [*runs, *(s for run in runs for s in SINGLES.findall(run))]}
    return {run[i : i + PIECE] for run in joined if len(run) > 2 for i in range(0, max(len(run) - PIECE + STRIDE, 1), STRIDE)}


def measured(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """The scores of each text's two worst words, and its number of different words."""
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lowered = [(t or "").lower() for t in part.column(1).to_pylist()]
                words = [set(t.split()) for t in lowered]
                texts = [w | joined_words(t) for w, t in zip(words, lowered)]
                if len(known) > 400_000:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, word_scores(new, *shared.value).tolist()))
                worst = [sorted(map(known.__getitem__, t))[-2:] if t else [] for t in texts]
                first = pa.array([w[-1] if w else NO_WORD for w in worst])
                second = pa.array([w[0] if len(w) > 1 else NO_WORD for w in worst])
                yield pa.RecordBatch.from_arrays([part.column(0), first, second, pa.array([len(w) for w in words])], names=["doc_id", "worst", "second", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, worst double, second double, n_words long")


def _of_text(worst, second, n_words) -> np.ndarray:
    return np.c_[worst, second, np.log1p(n_words), np.ones(len(worst))]


def fitted_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """A ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w = w + np.linalg.solve(slope, x.T @ (toxic - p) - 0.05 * w)
    return w


def trained(docs: DataFrame, labels: DataFrame) -> Detector:
    """Learn from ``labels`` (doc_id, toxic) and the texts they belong to."""
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = sampled(marked.where("toxic = 1"), "doc_id", TEXTS).unionByName(sampled(marked.where("toxic = 0"), "doc_id", TEXTS))
    # At most twice TEXTS rows of two numbers.
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled-texts")
    n = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        share = 0.999 if n.get(1) else 0.001
        return Detector(np.zeros(KINDS**3), 0.0, np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))]))
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")
    # A text that occurs often is one witness.
    used = texts.dropDuplicates(["text"]).select("toxic", word).where("length(word) between 3 and 40")
    used = staged(used.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")), "labelled-words")
    telling = F.col("bad") / n[1] > 10 * (F.col("good") + 0.5) / n[0]
    # So many toxic texts that hardly any word would be in them, and in no clean one, by chance.
    least = np.log(max(used.count(), 2)) / np.log(1 + n[0] / n[1])
    bad = used.where(telling & (F.col("bad") >= float(least))).orderBy(F.desc("bad"), "word").limit(WORDS).toPandas()
    good = sampled(used.where(~telling & (F.col("good") > 0)), "word", WORDS).toPandas()
    if not len(bad) or not len(good):
        share = n[1] / (n[0] + n[1])
        return Detector(np.zeros(KINDS**3), 0.0, np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))]))
    words = [*bad["word"], *good["word"]]
    toxic = np.arange(len(words)) < len(bad)
    weights, bias = fitted_words(words, toxic, np.r_[bad["bad"].to_numpy(float) ** 2, np.ones(len(good))])
    m = measured(texts, weights, bias).join(F.broadcast(picked), "doc_id").toPandas()
    return Detector(weights, bias, fitted_curve(_of_text(m["worst"], m["second"], m["n_words"]), m["toxic"].to_numpy(float)))


def scored(docs: DataFrame, detector: Detector) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text, with the measures behind it."""
    a, b, c, d = map(float, detector.curve)
    line = a * F.col("worst") + b * F.col("second") + c * F.log1p("n_words") + d
    return measured(docs, detector.weights, detector.bias).select("doc_id", (1 / (1 + F.exp(-line))).alias("score"), "worst", "second", "n_words")


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learning from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    detector = trained(docs, table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id"))))
    done = scored(docs, detector)
    return done.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst", "second", "n_words")
