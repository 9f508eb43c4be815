"""Mine hard negatives: vectors of other labels that score nearly as high as a positive.

All vectors are written as Parquet blocks, by label and along a Hilbert curve
through their space. A zone map holds the least and greatest value of every
component in each block. By interval arithmetic it bounds the scores that an
anchor can reach in a block. So Spark reads those blocks only that may hold one
of the wanted rows: first an anchor's positives, then the windows of scores that
its positives open. While a task goes through its blocks, the rows that it has
found raise the bounds, and further blocks fall away.

Anchors go to the tasks in pages of a fixed size, and a task hands on its few
best rows for each anchor, so neither grows with the table.

Components are scaled to whole numbers: scores are exact, and ties are real.

Cases: rows with a null ``vec_id``, label or vector, an empty vector, or a null
or non-finite component take no part. Vectors are compared with those of their
own length only. Scores are exact below 2^53. Rows that share a ``vec_id`` count
as one, that with the smallest label, then vector. An anchor without other rows
of its label, or with nothing in its windows, gives no rows; so does an empty
table. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.stages import staged
from quayside.session import new_work_dir

#: Rows that a block is meant to hold, and blocks at most: beyond that, blocks grow with the table.
BLOCK, MOST_BLOCKS = 1024, 4096
#: Anchors that are searched for at a time, about.
PAGE = 8192
#: Dimensions that the curve runs through, and its bits for each; further components are folded onto them.
CURVE_DIMENSIONS, CURVE_BITS = 16, 3
NONE = np.iinfo(np.int64).max


class Zones(NamedTuple):
    """Least and greatest components (blocks, size) and labels (blocks,) of the blocks that hold vectors of one length."""

    blocks: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    first_label: np.ndarray
    last_label: np.ndarray

    def scores(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each vector can have in each block."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return up @ self.least.T + down @ self.greatest.T, up @ self.greatest.T + down @ self.least.T


class Anchors(NamedTuple):
    """A page of anchors of one length, and the windows of scores (anchors, windows) that are searched for each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of points (n, d) with whole coordinates below 2^bits; needs d * bits < 63.

    Bits are handled from the highest down. Each level turns or mirrors what
    lies below it the way the curve enters that part of the space.
    """
    x = points.astype(np.int64).T.copy()
    d = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(d):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, d):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for i in range(d):
            place = place << 1 | (x[i] >> level & 1)
    return place


def _coordinates(vectors: np.ndarray) -> np.ndarray:
    """Where the curve finds vectors: components folded onto its dimensions, in steps that suit any scale."""
    d = min(CURVE_DIMENSIONS, vectors.shape[1])
    folded = np.zeros((len(vectors), d))
    for i in range(0, vectors.shape[1], d):
        part = vectors[:, i : i + d]
        folded[:, : part.shape[1]] += part
    size = np.sqrt((folded**2).mean(1, keepdims=True))
    steps = 1 << CURVE_BITS
    return np.clip(np.floor((folded / np.where(size > 0, size, 1) + 2) * steps / 4), 0, steps - 1)


def _scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``size``, ``place`` on the curve and ``vector``, whole numbers as packed doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            flat = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            places = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                places[rows] = hilbert_places(_coordinates(flat[starts[rows][:, None] + np.arange(size)]), CURVE_BITS)
            packed = [flat[a : a + n].tobytes() for a, n in zip(starts, sizes)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(sizes, pa.int32()), pa.array(places), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "size", "place", "vector"])

    return vectors.mapInArrow(run, "vec_id long, label long, size int, place long, vector binary")


def in_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """All vectors, written in blocks of one label's neighbours on the curve; ``block`` is a column."""
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    scaled = _scaled(own.where(sound), scale)
    single = scaled.groupBy("vec_id").agg(F.min(F.struct("label", "size", "place", "vector")).alias("row")).select("vec_id", "row.*")
    rows = staged(single, "scaled-vectors")
    blocks = min(max(1, math.ceil(rows.count() / BLOCK)), MOST_BLOCKS)
    # Equal vectors share a place; their ids part them, so that no block is larger than others.
    order = ["size", "label", "place", "vec_id"]
    dealt = rows.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
    return staged(dealt.withColumn("block", F.spark_partition_id()), "vector-blocks")


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(-1, size)


def zone_maps(blocks: DataFrame) -> dict[int, Zones]:
    """The zones of all blocks by vector length; each has one row for each block, of which there are at most MOST_BLOCKS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            block, size, label = (batch.column(c).to_numpy() for c in ("block", "size", "label"))
            for key in set(zip(block.tolist(), size.tolist())):
                rows = np.flatnonzero((block == key[0]) & (size == key[1]))
                part = _matrix(batch.column("vector").take(pa.array(rows)), key[1])
                edges = [part.min(0), part.max(0), label[rows].min(), label[rows].max()]
                if key in found:
                    edges = [f(a, b) for f, a, b in zip((np.minimum, np.maximum, min, max), edges, found[key])]
                found[key] = edges
        columns = [list(c) for c in zip(*((*key, a.tolist(), b.tolist(), int(x), int(y)) for key, (a, b, x, y) in found.items()))]
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["block", "size", "least", "greatest", "first_label", "last_label"]
    types = [pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.int64(), pa.int64()]
    parts = blocks.mapInArrow(run, "block int, size int, least array<double>, greatest array<double>, first_label long, last_label long")
    by_size = {}
    for row in parts.collect():
        by_size.setdefault(row["size"], []).append(row[:1] + row[2:])
    return {size: Zones(*map(np.array, zip(*rows))) for size, rows in by_size.items()}


def merged(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, owners and ranks (from 0) of the first ``most`` rows of each owner, by falling score, then id."""
    order = np.lexsort((ids, -score, owner))
    owner = owner[order]
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
    kept = rank < most
    return order[kept], owner[kept], rank[kept]


class Best:
    """The best rows that a task has found for each anchor and window."""

    def __init__(self, anchors: Anchors, zones: Zones, same_label: bool, most: int):
        self.anchors, self.same_label, self.most = anchors, same_label, most
        self.place = {int(b): i for i, b in enumerate(zones.blocks)}
        self.lowest, self.highest = zones.scores(anchors.vectors)
        self.scores = np.full((*anchors.low.shape, most), -np.inf)
        self.ids = np.full(self.scores.shape, NONE)

    def compare(self, block: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        a, at = self.anchors, self.place[block]
        low = np.maximum(a.low, self.scores[:, :, -1])  # a row must at least tie with the last one kept
        visits = np.flatnonzero(((self.highest[:, at, None] >= low) & (self.lowest[:, at, None] <= a.high)).any(1))
        if not len(visits):
            return
        scores = a.vectors[visits] @ vectors.T
        fits = a.labels[visits, None] == labels
        if self.same_label:
            fits &= a.ids[visits, None] != ids
        else:
            fits = ~fits
        scores[~fits] = np.nan
        for w in range(a.low.shape[1]):
            i, j = np.nonzero((scores >= low[visits, w, None]) & (scores <= a.high[visits, w, None]))
            if not len(i):
                continue
            owners = np.unique(visits[i])
            held = np.repeat(owners, self.most)
            all_scores = np.r_[scores[i, j], self.scores[owners, w].ravel()]
            all_ids = np.r_[ids[j], self.ids[owners, w].ravel()]
            chosen, owner, rank = merged(np.r_[visits[i], held], all_scores, all_ids, self.most)
            self.scores[owner, w, rank], self.ids[owner, w, rank] = all_scores[chosen], all_ids[chosen]

    def rows(self) -> pa.RecordBatch:
        i, w, k = np.nonzero(self.ids != NONE)
        columns = [self.anchors.ids[i], w, self.scores[i, w, k].astype(np.int64), self.ids[i, w, k]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window", "score", "vec_id"])


def best_rows(blocks: DataFrame, zones: Zones, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """The first ``most`` rows in each window of each anchor, with their ``rank`` from 1.

    They are of the anchor's label and not the anchor, or else of other labels.
    """
    size = anchors.vectors.shape[1]
    lowest, highest = zones.scores(anchors.vectors)
    visited = (highest >= anchors.low.min(1)[:, None]) & (lowest <= anchors.high.max(1)[:, None])
    labels = anchors.labels[:, None]
    if same_label:
        visited &= (zones.first_label <= labels) & (labels <= zones.last_label)
    else:
        visited &= (zones.first_label != labels) | (labels != zones.last_label)
    chosen = np.flatnonzero(visited.any(0))
    part = Zones(*(edge[chosen] for edge in zones))
    shared = blocks.sparkSession.sparkContext.broadcast((anchors, part))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*shared.value, same_label, most)
        for batch in batches:
            block, ids, label = (batch.column(c).to_numpy() for c in ("block", "vec_id", "label"))
            edges = np.r_[0, np.flatnonzero(block[1:] != block[:-1]) + 1, len(block)]
            for low, high in zip(edges[:-1], edges[1:]):
                best.compare(int(block[low]), ids[low:high], label[low:high], _matrix(batch.column("vector").slice(low, high - low), size))
        yield best.rows()

    read = blocks.where((F.col("size") == size) & F.col("block").isin(part.blocks.tolist())).select("block", "vec_id", "label", "vector")
    found = read.mapInArrow(run, "anchor_id long, window long, score long, vec_id long")
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``
    (whole numbers); ``is_anchor`` tells by ``vec_id`` which rows are anchors.
    An anchor's positives are its first rows of the same label by score (inner
    product). Its negatives for each are the first rows of other labels whose
    score is ``low`` to ``high`` percent of the positive's. Ties go to the
    smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    blocks = in_blocks(vectors, scale)
    anchors = blocks.where(is_anchor)
    pages = max(1, math.ceil(anchors.count() / PAGE))
    page = F.pmod(F.xxhash64("vec_id"), F.lit(pages)).cast("int").alias("page")
    paged = staged(anchors.select(page, "size", "vec_id", "label", "vector"), "anchor-pages")
    zones = zone_maps(blocks)
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = new_work_dir(spark, "hard-negatives")
    spark.createDataFrame([], names).write.parquet(out)
    for page, size in sorted(map(tuple, paged.select("page", "size").distinct().collect())):
        rows = paged.where((F.col("page") == page) & (F.col("size") == size)).toArrow()
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        everything = np.full((len(ids), 1), np.inf)
        one = Anchors(ids, labels, _matrix(rows.column("vector"), size), -everything, everything)
        near = best_rows(blocks, zones[size], one, True, positives).collect()  # a few rows for each anchor of the page
        if not near:
            continue
        place = {int(v): i for i, v in enumerate(ids)}
        lows, highs = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        for r in near:
            lows[place[r.anchor_id], r.rank - 1] = -(-low * r.score // 100)
            highs[place[r.anchor_id], r.rank - 1] = high * r.score // 100
        windows = spark.createDataFrame([(r.anchor_id, r.rank - 1, r.vec_id, r.score) for r in near], "anchor_id long, window long, positive_id long, positive_score long")
        found = best_rows(blocks, zones[size], one._replace(low=lows, high=highs), False, negatives)
        named = found.join(F.broadcast(windows), ["anchor_id", "window"])
        named.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.schema(names).parquet(out)

