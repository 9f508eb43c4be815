"""Count the tokens of texts, with huge texts cut into chunks that are encoded apart.

A byte-level vocabulary first cuts a text into pieces, from left to right, and
merges tokens inside a piece only. Where a piece starts depends on nothing
before it. So a huge text is cut into chunks that overlap, any task encodes any
chunk, and two neighbours are spliced where both start a piece at the same
place: from there on they agree. Each encoder looks a few characters ahead, so
places that close to a chunk's end prove nothing and aren't used. Where an
overlap has no common place, such as inside one endless word, the text is
encoded again with wider overlaps, in the end as wide as the text.

A piece holds white space only at its start. So all other texts are cut before each
run of white space, and each different cutting, mostly a word and the blank
before it, is encoded once and its count kept for the next time it turns up.

Cases: a null or empty text has no tokens and no bytes. The vocabulary's special
tokens are recognised where they stand in a text. Repeated rows and rows with
the same or no ``doc_id`` are counted each for itself. An empty table gives an
empty result. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.stages import staged, table
from quayside.llm.textarrays import SPACE, Texts, blocks

#: Characters of a chunk, and of the first overlap between two chunks.
CHUNK, OVERLAP = 1 << 16, 256
#: How much wider the overlaps get when chunks can't be spliced.
WIDEN = 16
#: Characters after its start that the cutting of a piece may look at.
LOOKAHEAD = 3
#: Bytes of texts that are cut at a time.
TEXT_BYTES = 32 << 20
#: Cuttings whose counts are kept, and the most bytes that such a one has.
KEPT, KEPT_BYTES = 500_000, 64
#: The last two bytes of characters that may be white space beyond ASCII: no cut follows them.
_BLANK = np.zeros(1 << 16, bool)
_BLANK[[*(int.from_bytes(chr(c).encode()[-2:]) for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF))]] = True
_BLANK.reshape(256, 256)[:, 0x1C:0x20] = True


class ChunkEncoder:
    """Token counts and piece starts, by the ``tokenizers`` library."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        cut = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space"):
            raise ValueError("chunks can only be spliced for byte-level vocabularies that take texts as they are")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("chunks can't be spliced around special tokens that take in what surrounds them")
        self.guard = LOOKAHEAD + max((len(t["content"]) for t in spec["added_tokens"]), default=0)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.cuts = not any(SPACE[list(t["content"].encode())].any() for t in spec["added_tokens"])
        self.kept = {}

    def _cuttings(self, block: Texts) -> np.ndarray:
        """Where the texts of a block, and the runs of white space in them, start."""
        starts = block.starts[block.ends > block.starts]
        if not self.cuts:
            return starts
        data, white = block.data, SPACE[block.data]
        runs = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        before = data[np.maximum(runs - 2, 0)].astype(np.int64) << 8 | data[runs - 1]
        return np.union1d(starts, runs[~_BLANK[before]])

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; nulls have none."""
        found = [np.zeros(0, np.int64)]
        for block in blocks(texts, TEXT_BYTES):
            at = self._cuttings(block)
            offsets = np.r_[at, len(block.data)].astype(np.int64)
            cuttings = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(block.data)]).dictionary_encode()
            different = cuttings.dictionary.to_pylist()
            numbers = [self.kept.get(c) for c in different]
            new = [i for i, n in enumerate(numbers) if n is None]
            if len(self.kept) + len(new) > KEPT:
                self.kept = {}
            for first in range(0, len(new), 10_000):
                some = new[first : first + 10_000]
                for i, e in zip(some, self.library.encode_batch_fast([different[i].decode() for i in some], add_special_tokens=False)):
                    numbers[i] = len(e)
                    if len(different[i]) <= KEPT_BYTES and len(self.kept) < KEPT:
                        self.kept[different[i]] = len(e)
            upto = np.r_[0, np.cumsum(np.array(numbers, np.int64)[cuttings.indices.to_numpy()])]
            found.append(upto[np.searchsorted(at, block.ends)] - upto[np.searchsorted(at, block.starts)])
        return np.concatenate(found)

    def piece_starts(self, text: str, ends: bool) -> tuple[list[int], list[int], int]:
        """Proven piece starts of a chunk, the tokens before each, and all its tokens.

        ``ends`` tells that the chunk ends where its text does, which then counts as a start too.
        """
        done = self.library.encode(text, add_special_tokens=False)
        proven = len(text) if ends else len(text) - self.guard
        places, before, last = [], [], None
        for i, (piece, (start, _)) in enumerate(zip(done.word_ids, done.offsets)):
            if piece != last and start <= proven:
                places.append(start)
                before.append(i)
            last = piece
        if ends:
            places.append(len(text))
            before.append(len(done))
        return places, before, len(done)


def _short_counts(docs: DataFrame, definition, chunk: int) -> DataFrame:
    """``docs`` with ``n_tokens``; texts longer than ``chunk`` keep their ``text`` and get none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition.value)
        for batch in batches:
            text = batch.column("text")
            long = pc.fill_null(pc.greater(pc.utf8_length(text), chunk), False)
            none = pa.scalar(None, text.type)
            counts = pa.array(encoder.counts(pc.if_else(long, none, text)), mask=long.to_numpy(zero_copy_only=False))
            names = [*batch.schema.names, "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(pc.if_else(long, text, none) if n == "text" else batch.column(n) for n in batch.schema.names), counts], names=names)

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{types}, n_tokens long")


def _chunks(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row``, ``part``, ``at``, ``ends`` and ``text`` of every chunk; each reaches ``overlap`` into the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "part", "at", "ends", "text"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                for part, at in enumerate(range(0, len(text), chunk)):
                    stop = at + chunk + overlap
                    one = (row, part, at, stop >= len(text), text[at:stop])
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(one, types)], names=names)
                    if stop >= len(text):
                        break  # the rest of the text lies in this chunk

    return long.select("row", "text").mapInArrow(run, "row long, part long, at long, ends boolean, text string")


def _seams(chunks: DataFrame, definition, overlap: int) -> DataFrame:
    """For both sides of every seam, and for the end of every text: piece starts there and the tokens before each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition.value)
        names = ["row", "seam", "sign", "places", "before"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for row, part, at, ends, text in zip(*(batch.column(c).to_pylist() for c in ("row", "part", "at", "ends", "text"))):
                places, before, total = encoder.piece_starts(text, ends)
                found = [(p + at, n) for p, n in zip(places, before)]
                sides = []
                if part:
                    sides.append((row, part, -1, [f for f in found if f[0] <= at + overlap]))
                if ends:
                    sides.append((row, -1, 1, [(0, total)]))
                else:
                    sides.append((row, part + 1, 1, [f for f in found if f[0] >= at + len(text) - overlap]))
                rows = [(r, seam, sign, [p for p, _ in f], [n for _, n in f]) for r, seam, sign, f in sides]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    return chunks.mapInArrow(run, "row long, seam long, sign long, places array<long>, before array<long>")


def _spliced(seams: DataFrame) -> DataFrame:
    """``row`` and ``n_tokens``, null for texts with a seam whose sides have no place in common."""
    side = lambda name, sign: F.max(F.when(F.col("sign") == sign, F.col(name)))
    joined = seams.groupBy("row", "seam").agg(
        side("places", 1).alias("left"), side("before", 1).alias("left_before"), side("places", -1).alias("right"), side("before", -1).alias("right_before")
    )
    place = F.get(F.array_intersect("left", "right"), F.lit(0))
    before = lambda places, counts: F.get(counts, (F.array_position(places, F.col("place")) - 1).cast("int"))
    tokens = F.when(F.col("seam") == -1, F.get("left_before", F.lit(0))).otherwise(before("left", "left_before") - before("right", "right_before"))
    counted = joined.withColumn("place", place).withColumn("n", tokens)
    return counted.groupBy("row").agg(F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text as UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``definition`` is the content of a ``tokenizers`` JSON file of a byte-level
    vocabulary. Texts of more than ``chunk`` characters are encoded in chunks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    own = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    first = staged(_short_counts(own, shared, chunk), "token-counts")
    long = first.where("text IS NOT NULL")
    counted = first.where("text IS NULL").select("doc_id", "n_bytes", "n_tokens")
    while not long.isEmpty():
        parts = _chunks(long, max(chunk, overlap), overlap)
        spread = parts.repartition(F.col("row"), F.col("part"))
        done = staged(_spliced(_seams(spread, shared, overlap)), "spliced-counts")
        named = long.drop("n_tokens").join(done, "row")
        counted = counted.unionByName(named.where("n_tokens IS NOT NULL").select("doc_id", "n_bytes", "n_tokens"))
        long = long.join(done.where("n_tokens IS NULL").select("row"), "row", "left_semi")
        overlap *= WIDEN
    return counted


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the path of a vocabulary file, by default the byte-level one in TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        done = count_tokens(table(spark, tables_dir, "documents"), f.read())
    return done.withColumn("over_limit", F.col("n_tokens") > limit)
