"""Link embeddings whose cosine is high, through an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codewords names a
cell of their product grid, in which the vector is filed. A search visits the
cells in the order of their distance from the vector (the multi-sequence
algorithm) until the cells that hold the wanted share of its possible
neighbours are done, and compares the vector with all that they hold. How far
to go is measured once, on neighbours made up at the lowest wanted cosine.

Vectors are compared only within their label. Equal vectors are one from the
start. Large cells are dealt over several tasks, and a task returns counts and
the links that join groups, never all pairs.

Cases: a vector that is null, empty, zero or holds null or non-finite
components, or whose label is null, links with nothing. Vectors of different
length don't link. Repeated rows are copies of each other. An empty table gives
an empty result. Columns other than key, vector and label are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.stages import sampled, staged, table

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Vectors of one label that a cell is meant to hold, and those of a cell that one task compares.
CELL, BLOCK = 256, 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _halves(vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of unit vectors, which are cut or filled with zeros to ``width``."""
    full = np.zeros((len(vectors), width))
    full[:, : vectors.shape[1]] = vectors[:, :width]
    return full[:, : width // 2], full[:, width // 2 :]


def _distances(half: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (half**2).sum(1)[:, None] - 2 * half @ codebook.T + (codebook**2).sum(1)


def fitted_codebook(half: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` codewords for half vectors, by k-means."""
    rng = np.random.default_rng(3)
    book = half[rng.choice(len(half), min(size, len(half)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(half, book).argmin(1)
        n = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, half)
        book = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], half[rng.integers(len(half), size=len(book))])
    return book


def fitted_reach(vectors: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> float:
    """How much farther than the nearest cell a search must go to meet ``recall`` of the neighbours at ``cosine``."""
    rng = np.random.default_rng(5)
    around = rng.standard_normal((8, *vectors.shape))
    around -= (around * vectors).sum(2, keepdims=True) * vectors
    near = cosine * vectors + np.sqrt(1 - cosine**2) * around / np.linalg.norm(around, axis=2, keepdims=True)
    beyond = np.zeros(near.shape[:2])
    for half, other, book in zip(_halves(vectors, vectors.shape[1]), np.split(near, [vectors.shape[1] // 2], axis=2), books):
        d = _distances(half, book)
        filed = _distances(other.reshape(-1, other.shape[2]), book).argmin(1).reshape(near.shape[:2])
        beyond += np.take_along_axis(d, filed.T, 1).T - d.min(1)
    return float(np.quantile(beyond, recall))


def cells_in_order(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells (i, j) by ``first[i] + second[j]``, up to ``reach`` above the lowest sum."""
    a, b = np.argsort(first), np.argsort(second)
    most = first[a[0]] + second[b[0]] + reach
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= most:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def _matrix(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors of a list column, for each length that occurs."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, _unit(flat[starts[rows][:, None] + np.arange(size)])


def _filed(kinds: DataFrame, books: list[np.ndarray], width: int, reach: float) -> DataFrame:
    """``kinds`` with the ``cell`` of each vector and the ``cells`` that its search visits."""
    shared = kinds.sparkSession.sparkContext.broadcast((books, reach))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (one, two), far = shared.value
        for batch in batches:
            cells = [None] * batch.num_rows
            for rows, unit in _matrix(batch.column("embedding")):
                a, b = (_distances(h, book) for h, book in zip(_halves(unit, width), (one, two)))
                for row, first, second in zip(rows, a, b):
                    cells[row] = [i * len(two) + j for i, j in cells_in_order(first, second, far)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c[0] for c in cells], pa.int32()), pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "cell", "cells"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds.schema)
    return kinds.mapInArrow(run, f"{types}, cell int, cells array<int>")


def _compared(rows: DataFrame, cosine: float) -> DataFrame:
    """Counts and joining links of searches; ``rows`` comes sorted by place, filed vectors before searches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, filed = None, []
        index = None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("label", "size", "cell", "block"))))
            search = batch.column("search").to_numpy(zero_copy_only=False)
            rep, copies = batch.column("rep").to_numpy(), batch.column("copies").to_numpy()
            unit = [None] * batch.num_rows
            for at, vectors in _matrix(batch.column("embedding")):
                for i, v in zip(at, vectors):
                    unit[i] = v
            homes, cells = batch.column("home").to_numpy(zero_copy_only=False), batch.column("cells")
            a, b, n = [], [], []
            edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1] or search[i] != search[i - 1]] + [len(keys)]
            for low, high in zip(edges[:-1], edges[1:]):
                if keys[low] != place:
                    place, filed, index = keys[low], [], None
                if not search[low]:
                    own = cells.slice(low, high - low)
                    filed.append((rep[low:high], copies[low:high], np.array(unit[low:high]), own.value_lengths().to_numpy(), own.flatten().to_numpy()))
                    continue
                if not filed:
                    continue
                if index is None:
                    index = tuple(map(np.concatenate, zip(*filed)))
                    group, owners, visited = np.arange(len(index[0])), np.repeat(np.arange(len(index[0])), index[3]), {}
                for start in range(low, high, 512):
                    stop = min(start + 512, high)
                    near = np.array(unit[start:stop]) @ index[2].T >= cosine
                    near &= rep[start:stop, None] != index[0]
                    for i in np.flatnonzero(near.any(1)):
                        hit = np.flatnonzero(near[i])
                        groups, first = np.unique(group[hit], return_index=True)
                        if len(groups) > 1:
                            group[np.isin(group, groups)] = groups[0]
                        a += [rep[start + i]] * len(groups)
                        b += index[0][hit[first]].tolist()
                        n += [int(index[1][hit].sum())] + [0] * (len(groups) - 1)
                        # Filed vectors whose own search doesn't come to this one's cell count the link here.
                        home = homes[start + i]
                        if home not in visited:
                            visited[home] = np.isin(np.arange(len(index[0])), owners[index[4] == home])
                        missed = hit[~visited[home][hit]]
                        a += index[0][missed].tolist()
                        b += [rep[start + i]] * len(missed)
                        n += [int(copies[start + i])] * len(missed)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n"])

    return rows.mapInArrow(run, "a long, b long, n long")


def linked_embeddings(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.9995) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, the smallest ``vec_id`` reachable by links, for every row.

    ``vectors`` has ``vec_id``, ``embedding`` (array of floats) and ``label``.
    ``recall`` is the share of neighbours at exactly ``cosine`` that a search
    meets; it meets more of nearer ones.
    """
    sound = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    own = vectors.select("vec_id", "label", "embedding")
    key = ["label", "embedding"]
    kinds = staged(own.where(sound).groupBy(*key).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vector-kinds")
    # A search stays within a label, so the largest one says how finely to cut.
    n = kinds.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    none = own.sparkSession.createDataFrame([], "rep long, n long, component long")
    found = none if n == 0 else _neighbours(kinds, n, cosine, recall)
    named = kinds.join(found, "rep", "left").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")
    )
    joined = own.join(named, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def _neighbours(kinds: DataFrame, n: int, cosine: float, recall: float) -> DataFrame:
    """``rep``, ``n`` (other vectors linked) and ``component`` of the vectors that have links.

    ``n`` is the number of vectors of the largest label.
    """
    chosen = sampled(kinds, "rep", SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    groups = [unit for _, unit in _matrix(chosen)]
    sample = max(groups, key=len)  # the usual length
    width = sample.shape[1]
    size = int(np.clip(np.ceil(np.sqrt(n / CELL)), 1, 1024))
    books = [fitted_codebook(half, size) for half in _halves(sample, width)]
    reach = fitted_reach(sample[:2000], books, cosine, recall) if width > 1 else np.inf
    filed = staged(_filed(kinds.withColumn("size", F.size("embedding")), books, width, reach), "filed-vectors")

    place = ["label", "size", "cell"]
    blocks = filed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = ["rep", "copies", "embedding"]
    index = filed.join(blocks, place).select(*place, F.pmod(F.xxhash64("rep"), "blocks").cast("int").alias("block"), F.lit(False).alias("search"), F.lit(None).cast("int").alias("home"), "cells", *held)
    searches = filed.select("label", "size", F.col("cell").alias("home"), F.explode("cells").alias("cell"), *held).join(blocks, place)
    searches = searches.select(*place, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("search"), "home", F.lit(None).cast("array<int>").alias("cells"), *held)
    rows = index.unionByName(searches).repartition(*place, "block").sortWithinPartitions(*place, "block", "search")
    links = staged(_compared(rows, cosine), "vector-links")
    grouped = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    return counts.join(grouped.withColumnRenamed("node", "rep"), "rep", "full")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and group of every embedding; the smallest of a group is kept."""
    done = linked_embeddings(table(spark, tables_dir, "embeddings"))
    return done.withColumn("kept", F.col("vec_id") == F.col("component_id"))
