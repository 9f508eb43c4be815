"""Remove passages that occur more than once in a corpus, to the byte.

Every byte that a string of ``width`` bytes covers goes if the same string
also starts anywhere else, in another document or in the same one. Matches
never cross documents.

1. Each string of ``width`` bytes picks its 32-byte part with the lowest hash
   as its anchor. Equal strings pick the same part, so only the surroundings
   of anchors that occur twice can hold repeated strings.
2. Surroundings that agree in full are repeats as they stand. One of each kind
   of the others is cut from its text.
3. The kinds are lined up by their anchors and sorted column by column: every
   round adds one symbol of each kind and updates their order (the columns'
   Burrows-Wheeler transform) and the common prefixes of neighbours. The
   columns lie in a temporary file that is read in sequence, so a task holds
   two numbers per kind, however long the strings are.

Cases: a null or empty text, and one shorter than ``width``, loses nothing and
counts 0 bytes if null. Repeated rows are repeats of each other. Equal keys
with different texts are told apart. An empty table gives an empty result.
Other columns of the input are handed on by ``without_repeats``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.stages import staged, table
from quayside.llm.textarrays import blocks, mixed

WIDTH = 200
PART = 32
PAD = 256
TOP = np.uint64(0xFFFFFFFF00000000)


def _part_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the PART bytes from every position on."""
    h = data.astype(np.uint64)
    for bits in (8, 16, 32):  # 2, 4 and 8 bytes as they are
        step = bits // 8
        h = h[:-step] | h[step:] << np.uint64(bits)
    for step, factor in ((8, 0x9E3779B97F4A7C15), (16, 0xC2B2AE3D27D4EB4F)):
        h = h * np.uint64(factor)
        h ^= h >> np.uint64(32)
        h = h[:-step] * np.uint64(0x165667B19E3779F9) + h[step:]
    return mixed(h)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring keys."""
    n = len(keys) - width + 1
    full = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(keys)] = keys
    cells = full.reshape(-1, width)
    from_left = np.minimum.accumulate(cells, axis=1).ravel()
    from_right = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def anchors(texts: pa.Array, width: int) -> Iterator[dict[str, np.ndarray]]:
    """Row, place, hash and surroundings of every anchor in a column of texts."""
    reach = width - PART
    for block in blocks(texts):
        if len(block.data) < width:
            continue
        parts = _part_hashes(block.data)
        # The place in the low half lets the leftmost of equal hashes win.
        keys = (parts & TOP) | np.arange(len(parts), dtype=np.uint64)
        lowest = _lowest(keys, reach + 1)
        fits = np.zeros(len(lowest) + 1, np.int32)
        long = block.ends - block.starts >= width
        np.add.at(fits, block.starts[long], 1)
        np.add.at(fits, block.ends[long] - width + 1, -1)
        at = (lowest[np.cumsum(fits[:-1]) > 0] & ~TOP).astype(np.int64)
        if not len(at):
            continue
        at = at[np.r_[True, at[1:] != at[:-1]]]
        row = np.searchsorted(block.ends, at, "right")
        low = np.maximum(at - reach, block.starts[row])
        high = np.minimum(at + width, block.ends[row])
        around = mixed(((at - low) * 1024 + (high - at)).astype(np.uint64))
        for step in range(0, reach + width, PART):
            around = mixed(around * np.uint64(0x9E3779B97F4A7C15) + parts[np.minimum(low + step, high - PART)])
        yield {"row": block.first + row, "at": at - block.starts[row], "anchor": parts[at].view(np.int64), "around": around.view(np.int64), "left": at - low, "right": high - at}


def _found_anchors(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for a in anchors(batch.column(1), width):
                # One number for place and surroundings keeps the rows short.
                place = (a["at"] << 16) + (a["left"] << 8) + a["right"]
                columns = [a["anchor"], a["around"], keys[a["row"]], place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "around", "document", "place"])

    return docs.mapInArrow(run, "anchor long, around long, document long, place long")


def column_sorted_matches(columns: Iterator[np.ndarray], n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column plus one that matches of ``width`` symbols cover in each of ``n`` rows.

    ``columns`` gives one symbol per row and round; PAD never matches. Rows
    are kept sorted by their symbols so far, read backwards; ``common`` holds
    how many of them each row shares with the one before it.
    """
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    first, last = np.full(n, np.iinfo(np.int32).max, np.int32), np.zeros(n, np.int32)
    for c, column in enumerate(columns):
        symbols = column[order]
        moved = np.argsort(symbols, kind="stable")
        bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(symbols[moved]) != 0]), n]
        new = np.zeros(n + 1, np.int32)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low > 1 and symbols[moved[low]] != PAD:
                # Two rows share what all rows that stood between them share.
                rows = moved[low:high]
                new[low + 1 : high] = np.minimum.reduceat(common[: rows[-1] + 1], rows[:-1] + 1) + 1
        order, common = order[moved], new
        if c >= width - 1:
            hit = order[np.maximum(common[:-1], common[1:]) >= width]
            first[hit] = np.minimum(first[hit], c + 1 - width)
            last[hit] = c + 1
    return first, last


def _matched(kinds: DataFrame, width: int) -> DataFrame:
    """What the kinds (anchor, around, left, piece) share with others, relative to the anchor."""
    reach = width - PART
    span = reach + width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts = [], []
        with tempfile.TemporaryFile() as file:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = np.full((batch.num_rows, span), PAD, np.uint16)
                for i, (left, piece) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                    rows[i, reach - left : reach - left + len(piece)] = np.frombuffer(piece, np.uint8)
                parts.append((file.tell(), batch.num_rows))
                np.ascontiguousarray(rows.T).tofile(file)
                names.append(batch.select([0, 1]))
            file.flush()

            def column(c: int) -> np.ndarray:
                read = []
                for start, n in parts:
                    file.seek(start + c * n * 2)
                    read.append(np.frombuffer(file.read(n * 2), np.uint16))
                return np.concatenate(read)

            n = sum(rows for _, rows in parts)
            if n:
                first, last = column_sorted_matches(map(column, range(span)), n, width)
        done = 0
        for batch in names:
            part = slice(done, done + batch.num_rows)
            done += batch.num_rows
            hit = pa.array(last[part] > 0)
            arrays = [batch.column(0), batch.column(1), pa.array(first[part].astype(np.int64) - reach), pa.array(last[part].astype(np.int64) - reach)]
            yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "around", "low", "high"]).filter(hit)

    return kinds.select("anchor", "around", "left", "piece").mapInArrow(run, "anchor long, around long, low long, high long")


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``document`` and ``spans`` (low, high) of the repeated bytes; spans may overlap.

    ``width`` lies between 64 and 255.
    ``docs`` has ``document`` (a long that tells texts apart) and ``text``.
    """
    # Finding the anchors again costs less than a table of them all, of which most occur once.
    found = _found_anchors(docs, width)
    twice = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("alike")).where("n > 1")
    # As a table of its own the one side lets Spark split anchors that are very frequent on the other.
    twice = staged(twice.select("anchor", "alike"), "anchors-found-twice")
    repeated = staged(found.join(twice, "anchor"), "repeated-anchors").withColumns(
        {"at": F.shiftright("place", 16), "left": F.shiftright("place", 8).bitwiseAND(255).cast("int"), "right": F.col("place").bitwiseAND(255).cast("int")}
    )

    one = F.min(F.struct("document", "at", "left", "right")).alias("one")
    kinds = repeated.where(~F.col("alike")).groupBy("anchor", "around").agg(F.count("*").alias("n"), one)
    kinds = staged(kinds.select("anchor", "around", "n", "one.*"), "anchor-kinds")
    wanted = kinds.groupBy("document").agg(F.collect_list(F.struct("anchor", "around", "left", "at", "right")).alias("wanted"))
    # Repeated rows have one text, which is needed once.
    holders = docs.join(wanted.hint("shuffle_hash"), "document").select("document", F.col("text").cast("binary").alias("data"), F.explode("wanted").alias("w"))
    pieces = holders.select("w.anchor", "w.around", "w.left", F.substring("data", (F.col("w.at") - F.col("w.left") + 1).cast("int"), F.col("w.left") + F.col("w.right")).alias("piece"))
    shared = _matched(pieces.repartition("anchor"), width)
    full = kinds.where("n > 1").select("anchor", "around", (-F.col("left")).cast("long").alias("low"), F.col("right").cast("long").alias("high"))
    covered = full.unionByName(shared).groupBy("anchor", "around").agg(F.min("low").alias("low"), F.max("high").alias("high"))

    span = lambda low, high: F.struct((F.col("at") + low).alias("low"), (F.col("at") + high).alias("high")).alias("span")
    alike = repeated.where("alike").select("document", span(-F.col("left"), F.col("right")))
    partly = repeated.where(~F.col("alike")).join(covered, ["anchor", "around"]).select("document", span(F.col("low"), F.col("high")))
    return alike.unionByName(partly).groupBy("document").agg(F.collect_list("span").alias("spans"))


def cut(data: np.ndarray, low: np.ndarray, high: np.ndarray, whole_characters: bool = False) -> tuple[bytes, int]:
    """``data`` without the spans, and how many runs of bytes went.

    With ``whole_characters``, UTF-8 characters that a span cuts go as well.
    """
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, low, 1)
    np.add.at(edges, high, -1)
    gone = np.cumsum(edges[:-1]) > 0
    if whole_characters and len(data):
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.r_[begins, len(data)]))
    return data[~gone].tobytes(), int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))


def without_repeats(docs: DataFrame, width: int = WIDTH, whole_characters: bool = False) -> DataFrame:
    """The columns of ``docs`` with ``text`` as the kept bytes, and ``n_bytes`` and ``n_spans`` under ``removed``."""
    document = F.xxhash64("doc_id", "text")
    spans = repeated_spans(docs.select(document.alias("document"), "text"), width)
    rows = docs.select(document.alias("document"), F.struct("*").alias("doc"), F.col("text").cast("binary").alias("data"))
    joined = rows.join(spans.hint("shuffle_hash"), "document", "left")
    others = [c for c in docs.columns if c != "text"]
    flat = joined.select(*[F.col("doc")[c].alias(f"c{i}") for i, c in enumerate(others)], "data", F.col("spans.low").alias("low"), F.col("spans.high").alias("high"))
    names = [f"c{i}" for i in range(len(others))] + ["data", "n_bytes", "n_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(others)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                kept, n_bytes, n_spans = [], [], []
                for data, low, high in zip(part.column(k), part.column(k + 1), part.column(k + 2)):
                    text = data.as_py()
                    n_bytes.append(len(text or b""))
                    if low.is_valid and text:
                        text, n = cut(np.frombuffer(text, np.uint8), low.values.to_numpy(), high.values.to_numpy(), whole_characters)
                    kept.append(text)
                    n_spans.append(n if low.is_valid and n_bytes[-1] else 0)
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in range(k)], pa.array(kept, pa.binary()), pa.array(n_bytes), pa.array(n_spans)], names=names)

    types = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others)]
    done = flat.mapInArrow(run, ", ".join([*types, "data binary, n_bytes long, n_spans long"]))
    where = {c: f"c{i}" for i, c in enumerate(others)} | {"text": "data"}
    return done.select(*[F.col(where[c]).alias(c) for c in docs.columns], F.struct("n_bytes", "n_spans").alias("removed"))


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much of it repeats, and the digest of what is left."""
    done = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.coalesce(F.col("text"), F.lit("").cast("binary"))
    n_bytes = F.col("removed.n_bytes")
    return done.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length(kept)).alias("n_removed"), F.col("removed.n_spans").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))
