"""Score texts with a hidden Markov language model trained on a corpus.

A latent state (in a mixed corpus: a language, register or topic) emits every
token and changes rarely. Baum-Welch training runs over the whole corpus: each
task computes the expected counts of its texts, which are summed over all
partitions, and the new model goes back to the tasks. A text's score is the
exact probability of its token sequence, by the scaled forward recursion.

States emit token classes: the most frequent words are classes of their own,
all other words share classes by their last bytes, within which a word is as
likely as its count in the corpus makes it. The model's size therefore has a
fixed bound, while every word of the corpus is counted.

Cases: a null or empty text is the end token alone. Words that the training
texts lack count as seen once less than a word seen once. Repeated documents
score alike. With no training text every word is unknown. An empty table gives
an empty result. Columns other than the key and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.stages import sampled, staged, table
from quayside.llm.textarrays import blocks, words

STATES = 8
#: Words with a class of their own, and classes for the others.
FREQUENT, ENDINGS = 32_000, 2_048
#: Tokens whose states are held at a time in training, about.
HELD = 1 << 18
END = np.uint64(1)
LOG10 = float(np.log(10))


class Model(NamedTuple):
    """Start (K), change (K x K) and emission (classes x K) probabilities."""

    start: np.ndarray
    change: np.ndarray
    emit: np.ndarray


def _tokens(texts: pa.Array) -> Iterator[tuple]:
    """Per block: first and last row, token hashes with an end after each text, their endings and each text's length."""
    for block in blocks(texts):
        w = words(block)
        counts = np.bincount(w.text, minlength=block.last - block.first)
        place = np.arange(len(w.hashes)) + w.text
        hashes = np.full(len(w.hashes) + len(counts), END)
        hashes[place] = w.hashes
        endings = np.zeros(len(hashes), np.int64)
        tail = np.zeros(len(w.hashes), np.int64)
        for back in (1, 2, 3):
            at = w.ends - back
            tail = tail * 257 + np.where(at >= w.starts, block.data[np.maximum(at, 0)], 256)
        endings[place] = tail * 2654435761 % 4294967291 % ENDINGS
        yield block.first, block.last, hashes, endings, counts + 1


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (hash), ``ending`` and ``c`` for every token of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Counting a whole batch at a time leaves less to shuffle.
            parts = [(h, e) for _, _, h, e, _ in _tokens(batch.column(0))]
            if parts:
                hashes, first, c = np.unique(np.concatenate([h for h, _ in parts]), return_index=True, return_counts=True)
                endings = np.concatenate([e for _, e in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(c)], names=["token", "ending", "c"])

    parts = docs.select("text").mapInArrow(run, "token long, ending int, c long")
    return parts.groupBy("token").agg(F.first("ending").alias("ending"), F.sum("c").alias("c"))


class Classes(NamedTuple):
    """What tasks need to class tokens: sorted hashes of frequent words and their log10 base probability."""

    tokens: np.ndarray
    base: np.ndarray
    mass: np.ndarray
    unseen: float


def token_classes(counts: DataFrame, total: int, distinct: int) -> Classes:
    """The classes, from at most FREQUENT counts and ENDINGS sums."""
    # How many tokens have about which count tells from where on they are few enough.
    level = F.floor(F.log2("c") * 16).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).toPandas().sort_values("level", ascending=False)
    lowest = levels["level"][levels["n"].cumsum() <= FREQUENT].min() if len(levels) else 0
    top = counts.where(level >= int(np.nan_to_num(lowest, nan=1 << 20))).toPandas().sort_values("token")
    scale = total + distinct + 1
    endings = np.ones(ENDINGS)  # one unseen word in each class
    sums = counts.groupBy("ending").agg((F.sum("c") + F.count("*")).alias("n")).toPandas()
    endings[sums["ending"].to_numpy(int)] += sums["n"].to_numpy(float)
    np.subtract.at(endings, top["ending"].to_numpy(int), top["c"].to_numpy(float) + 1)
    return Classes(top["token"].to_numpy(np.int64), np.log10((top["c"].to_numpy(float) + 1) / scale), np.log10(endings / scale), float(-np.log10(scale)))


def _classed(hashes: np.ndarray, endings: np.ndarray, classes: Classes) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token, and whether it is a frequent word."""
    h = hashes.view(np.int64)
    at = np.minimum(np.searchsorted(classes.tokens, h), max(len(classes.tokens) - 1, 0))
    known = classes.tokens[at] == h if len(classes.tokens) else np.zeros(len(h), bool)
    return np.where(known, at, FREQUENT + endings).astype(np.uint16), known


def encoded(docs: DataFrame, classes: Classes) -> DataFrame:
    """Per row of ``docs`` (key, doc_id, text) its classes (16-bit integers) and the base score of its frequent words."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = Classes(*shared.value)
        base = np.concatenate([c.base, np.zeros(1)])
        for batch in batches:
            for first, last, hashes, endings, lengths in _tokens(batch.column(2)):
                ids, known = _classed(hashes, endings, c)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                frequent = np.add.reduceat(np.where(known, base[np.where(known, ids, 0)], 0.0), starts)
                within = np.add.reduceat(np.where(known, 0.0, -c.mass[endings]), starts)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 2]).astype(np.int32).tobytes())
                columns = [
                    *[batch.column(c).slice(first, last - first) for c in (0, 1)],
                    pa.Array.from_buffers(pa.binary(), last - first, [None, offsets, pa.py_buffer(ids.tobytes())]),
                    pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), starts)), pa.array(frequent), pa.array(within),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "ids", "n_tokens", "n_frequent", "frequent_score", "class_score"])

    return docs.select("key", "doc_id", "text").mapInArrow(run, "key long, doc_id long, ids binary, n_tokens long, n_frequent long, frequent_score double, class_score double")


def rare_word_scores(docs: DataFrame, counts: DataFrame, classes: Classes) -> DataFrame:
    """Per ``key`` the base score of its text's other words, and how many of them the corpus has, times the rows of that key.

    The counts of rare words are as many as the corpus makes them, so they
    meet the documents in a join rather than in each task's memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, hashes, endings, lengths in _tokens(batch.column(1)):
                rare = ~_classed(hashes, endings, Classes(*shared.value))[1]
                text = np.repeat(np.arange(len(lengths)), lengths)[rare]
                order = np.lexsort((hashes[rare], text))
                h, text = hashes[rare][order], text[order]
                new = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (text[1:] != text[:-1])]) if len(h) else np.zeros(0, int)
                n = np.diff(np.r_[new, len(h)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first + text[new]]), pa.array(h[new].view(np.int64)), pa.array(n)], names=["key", "token", "n"])

    found = docs.select("key", "text").mapInArrow(run, "key long, token long, n int")
    c = F.coalesce(F.col("c"), F.lit(0))
    joined = found.join(counts.select("token", "c"), "token", "left")
    return joined.groupBy("key").agg(
        F.sum(F.col("n") * (F.log10(c + 1) + F.lit(classes.unseen))).alias("rare_score"),
        F.sum(F.when(c > 0, F.col("n")).otherwise(0)).cast("long").alias("n_rare"),
    )


class Steps(NamedTuple):
    """Texts side by side, longest first: all first tokens, then all second ones, and so on.

    ``ids`` are the tokens in this order, ``running`` tells how many texts have
    a token at each step and ``first`` where in ``ids`` the step begins.
    """

    ids: np.ndarray
    running: np.ndarray
    first: np.ndarray


def in_steps(texts: list[bytes]) -> Steps:
    lengths = np.array([len(x) // 2 for x in texts])
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    first = np.cumsum(running) - running
    place = np.empty(len(texts), np.int64)
    place[order] = np.arange(len(texts))
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids = np.empty(len(step), np.uint16)
    ids[first[step] + np.repeat(place, lengths)] = np.frombuffer(b"".join(texts), np.uint16)
    return Steps(ids, running, first)


def _forward(seen: np.ndarray, running: np.ndarray, model: Model, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """State shares and scale of every token of some steps; ``before`` are the shares one step earlier."""
    shares, scale = np.empty_like(seen), np.empty((len(seen), 1), seen.dtype)
    at = 0
    for n in running:
        now = seen[at : at + n] * (model.start if before is None else before[:n] @ model.change)
        total = scale[at : at + n] = np.maximum(now.sum(1, keepdims=True), 1e-30)
        before = np.divide(now, total, out=shares[at : at + n])
        at += n
    return shares, scale


def expected_counts(texts: list[bytes], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch counts (start, change, emission) and log likelihood of whole texts, however long.

    Only some steps' state shares are held at a time. The forward pass keeps
    those at the borders and the backward pass computes the others again.
    """
    steps = in_steps(texts)
    model = Model(*[p.astype(np.float64) for p in model])
    k = len(model.start)
    start, change, emission, likelihood = np.zeros(k), np.zeros((k, k)), np.zeros((len(model.emit), k)), 0.0
    borders = np.r_[np.flatnonzero(np.diff(steps.first // HELD, prepend=-1)), len(steps.running)]
    parts = [(steps.running[a:b], steps.ids[steps.first[a] : steps.first[b - 1] + steps.running[b - 1]]) for a, b in zip(borders, borders[1:])]
    befores = [None]
    for running, ids in parts:
        held = _forward(model.emit[ids], running, model, befores[-1])
        befores.append(held[0][len(ids) - running[-1] :].copy())
        likelihood += float(np.log(held[1]).sum())
    after = np.zeros((0, k))  # what follows a token makes of its states, before the change to the next one
    for i, (running, ids) in reversed(list(enumerate(parts))):
        seen = model.emit[ids]
        shares, scale = held if i == len(parts) - 1 else _forward(seen, running, model, befores[i])
        seen /= scale
        at = len(ids)
        for n in running[::-1]:
            at -= n
            now, go_on = shares[at : at + n], len(after)
            change += now[:go_on].T @ after
            later = np.ones((n, k))
            np.matmul(after, model.change.T, out=later[:go_on])
            now *= later
            after = later
            after *= seen[at : at + n]
        for s in range(k):
            emission[:, s] += np.bincount(ids, shares[:, s], minlength=len(emission))
        if i == 0:
            start = shares[: running[0]].sum(0)
    return start, change * model.change, emission, likelihood


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts of like length together, about HELD tokens at a time; a longer text is a group of its own."""
    texts = sorted(texts, key=len, reverse=True)
    group = np.cumsum([len(x) // 2 for x in texts]) // HELD
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        if len(part):
            yield texts[part[0] : part[-1] + 1]


def reestimated(start: np.ndarray, change: np.ndarray, emission: np.ndarray, prior: np.ndarray) -> Model:
    """The model that the expected counts make likeliest, smoothed towards the corpus' class shares."""
    smoothing = 200.0
    emit = (emission + smoothing * prior[:, None]) / (emission.sum(0) + smoothing * prior.sum())
    change = change + 1.0
    return Model(((start + 1) / (start + 1).sum()).astype(np.float32), (change / change.sum(1, keepdims=True)).astype(np.float32), emit.astype(np.float32))


def first_model(sample: list[bytes], prior: np.ndarray, states: int, rounds: int = 12) -> Model:
    """A starting point from a small sample: each text begins in one state drawn by its seed."""
    rng = np.random.default_rng(7)
    emission = np.zeros((len(prior), states))
    for text in sample:
        emission[:, rng.integers(states)] += np.bincount(np.frombuffer(text, np.uint16), minlength=len(prior))
    model = reestimated(np.ones(states), np.full((states, states), 1.0) + 50 * np.eye(states), emission, prior)
    for _ in range(rounds):
        totals = [0, 0, 0]
        for texts in _groups(sample):
            totals = [a + b for a, b in zip(totals, expected_counts(texts, model))]
        model = reestimated(*totals, prior) if sample else model
    return model


def baum_welch_step(texts: DataFrame, model: Model, prior: np.ndarray) -> Model:
    """One round of training over all ``texts`` (ids): counts of all partitions summed, then the new model."""
    shared = texts.sparkSession.sparkContext.broadcast(tuple(model))
    states = len(model.start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = Model(*shared.value)
        totals = None
        for batch in batches:
            for texts in _groups(batch.column(0).to_pylist()):
                new = expected_counts(texts, m)
                totals = new[:3] if totals is None else [a + b for a, b in zip(totals, new)]
        if totals is not None:
            # Rows below 0 hold the counts of starts (-1) and of changes from each state.
            rows = np.vstack([totals[0][None], totals[1], totals[2]])
            keys = np.r_[-1, -2 - np.arange(states), np.arange(len(totals[2]))]
            used = rows.any(1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[used]), *[pa.array(c) for c in rows[used].T]], names=["row", *[f"s{i}" for i in range(states)]])

    names = [f"s{i}" for i in range(states)]
    parts = texts.select("ids").mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names))
    summed = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    key, counts = summed["row"].to_numpy(), summed[names].to_numpy(float)
    start, change, emission = np.zeros(states), np.zeros((states, states)), np.zeros((len(prior), states))
    start += counts[key == -1].sum(0)
    change[-2 - key[key < -1]] = counts[key < -1]
    emission[key[key >= 0]] = counts[key >= 0]
    return reestimated(start, change, emission, prior)


def sequence_scores(ids: list[bytes], model: Model) -> np.ndarray:
    """Log10 probability of each whole sequence, by the scaled forward recursion."""
    lengths = np.array([len(x) // 2 for x in ids])
    order = np.argsort(-lengths, kind="stable")
    flat = np.frombuffer(b"".join(ids), np.uint16)
    at = (np.cumsum(lengths) - lengths)[order]
    left = lengths[order]
    change, emit = model.change.astype(np.float64), model.emit
    now = np.tile(model.start.astype(float), (len(ids), 1))
    scores = np.zeros(len(ids))
    running = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left")
    for t, n in enumerate(running):  # the n longest texts have a token t
        now = (now[:n] if t == 0 else now[:n] @ change) * emit[flat[at[:n] + t]]
        total = now.sum(1)
        scores[:n] += np.log10(total)
        now /= total[:, None]
    out = np.empty(len(ids))
    out[order] = scores
    return out


def class_sequence_scores(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` with ``model_score`` in place of ``ids``."""
    shared = texts.sparkSession.sparkContext.broadcast(tuple(model))
    kept = [c for c in texts.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sequence_scores(batch.column("ids").to_pylist(), Model(*shared.value))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(scores)], names=[*kept, "model_score"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "ids")
    return texts.mapInArrow(run, f"{types}, model_score double")


def score_documents(docs: DataFrame, training: Column, states: int = STATES, rounds: int = 3, sample: int = 2_000) -> DataFrame:
    """Every document of ``docs`` scored by a model of those for which ``training`` holds.

    ``rounds`` Baum-Welch rounds over all training texts follow a starting
    point that is found on at most ``sample`` of them.
    """
    # Rows that agree in doc_id and text share a key; their rare words are counted together.
    own = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    learnt = docs.where(training)
    counts = staged(token_counts(learnt), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    classes = token_classes(counts, total, distinct)
    texts = staged(encoded(own, classes).withColumn("learnt", training), "classed-texts")
    prior = np.zeros(FREQUENT + ENDINGS)
    prior[: len(classes.base)] = 10.0**classes.base
    prior[FREQUENT:] = 10.0**classes.mass
    chosen = sampled(texts.where("learnt").where(F.col("n_tokens") <= 4096), "doc_id", sample)
    model = first_model([bytes(r.ids) for r in chosen.select("ids").collect()], prior, states)
    for _ in range(rounds):
        model = baum_welch_step(texts.where("learnt"), model, prior)
    copies = texts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    scored = class_sequence_scores(texts, model).join(rare_word_scores(own, counts, classes), "key", "left").join(copies, "key", "left")
    of_one = F.coalesce("copies", F.lit(1))
    rare = F.coalesce(F.col("rare_score") / of_one, F.lit(0.0))
    return scored.select(
        "doc_id",
        (~F.col("learnt")).alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce((F.col("n_rare") / of_one).cast("long"), F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + rare).alias("base_score"),
        # Within its class a rare word has its share of the class.
        (F.col("model_score") + F.col("class_score") + rare).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learning from six sevenths of them."""
    return score_documents(table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
