"""Encode texts with a byte-pair vocabulary, and decode them again.

The vocabulary is a ``tokenizers`` JSON file whose model is BPE over words:
texts are brought to composed lower case, cut at white space, into letters,
single digits and runs of other characters, and every piece is merged from its
bytes. A segment tree over the ranks of adjacent pairs holds the next merge at
its root, so a piece of any length costs a logarithmic update per merge.

Cases: a null text counts as empty and gives no ids. The vocabulary's special
tokens are recognised where they stand in a text, unless ``control`` is off. Repeated documents are
encoded alike. An empty table gives an empty result. Columns other than the
key and the text are not read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.stages import table

#: The rank of two tokens that don't merge.
NO_PAIR = 1 << 24
#: Characters with the Unicode property White_Space.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")


class RankTree:
    """The lowest of many ranks, leftmost first, under changes of single ranks.

    A node holds the lower of its two children. Each rank carries its position
    in the low half, so the root tells both.
    """

    def __init__(self, ranks: list[int]):
        self.size = n = len(ranks)
        self.nodes = nodes = [0] * n + [rank << 32 | at for at, rank in enumerate(ranks)]
        for i in range(n - 1, 0, -1):
            left, right = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = left if left < right else right

    def lowest(self) -> tuple[int, int]:
        """The lowest rank and its leftmost position."""
        root = self.nodes[1]
        return root >> 32, root & 0xFFFFFFFF

    def change(self, at: int, rank: int) -> None:
        nodes, i, low = self.nodes, at + self.size, rank << 32 | at
        while nodes[i] != low:
            nodes[i] = low
            if i == 1:
                break
            other = nodes[i ^ 1]
            if other < low:
                low = other
            i >>= 1


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Recent(dict):
    """Results of ``make`` by argument, of which the latest ``size`` to twice as many are kept."""

    def __init__(self, make, size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class WordBpe:
    """Encoder and decoder for the text of one vocabulary file."""

    def __init__(self, definition: str, control: bool = True, cached_words: int = 400_000):
        spec = json.loads(definition)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        characters = byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.last = [vocabulary[c + end] for c in characters]
        # Two tokens in one integer are found faster than as a pair.
        self.merges = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.made = [vocabulary[a + b] for a, b in spec["model"]["merges"]]
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if control and self.special else None
        self.known = Recent(self.word, cached_words)

    def merged(self, piece: str) -> list[int]:
        """The ids of one piece: merges from the lowest rank up, leftmost first."""
        data = piece.encode("utf-8", "surrogatepass")
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        n = len(ids)
        if n == 1:
            return ids
        find, made = self.merges.get, self.made
        ranks = [find(a << 32 | b, NO_PAIR) for a, b in zip(ids, ids[1:])]
        tree = RankTree(ranks)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while True:
            rank, at = tree.lowest()
            if rank == NO_PAIR:
                return [i for i in ids if i >= 0]
            gone, left = after[at], before[at]
            ids[at] = new = made[rank]
            ids[gone] = -1
            after[at] = follows = after[gone]
            ranks[at] = NO_PAIR
            if follows < n:
                before[follows] = at
                ranks[at] = find(new << 32 | ids[follows], NO_PAIR)
                if ranks[gone] != NO_PAIR:
                    tree.change(gone, NO_PAIR)
            tree.change(at, ranks[at])
            if left >= 0:
                rank = find(ids[left] << 32 | new, NO_PAIR)
                if ranks[left] != rank:
                    tree.change(left, rank)
                    ranks[left] = rank

    def word(self, word: str) -> bytes:
        """The ids of a word between white space, as little-endian 32-bit integers."""
        if word.isascii() and word.isalpha():
            pieces = [word.lower()]
        else:
            # Every character is lowered by itself, so a final capital sigma gives the plain small one.
            pieces = PIECE.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())
        if pieces == [word]:
            ids = self.merged(word)
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        parts = self.find_special.split(text) if self.find_special else [text]
        special = self.special
        return b"".join(
            special[part].to_bytes(4, "little") if i % 2 else b"".join(map(self.known.__getitem__, SPACE.split(part)))
            for i, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The tokens parted by blanks, as the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _mapped(docs: DataFrame, definition: str, column: str, schema: str, make, control: bool = True) -> DataFrame:
    """``docs`` (key, column) through ``make(coder, values)``, some hundred rows at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(shared.value, control)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([rows.column(0), *make(coder, rows.column(1).to_pylist())], schema=None, names=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", column).mapInArrow(run, schema)


def read_vocabulary(path: str | None = None) -> str:
    """The definition in a vocabulary file, by default the word vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str, control: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every document.

    Without ``control``, a special token's string in a text is text like any other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _mapped(docs, definition, "text", f"doc_id {kind}, ids binary", lambda coder, texts: [pa.array([coder.encode(t or "") for t in texts], pa.binary())], control)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that the ids stand for."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    make = lambda coder, ids: [pa.array(ids, pa.binary()), pa.array([coder.decode(i or b"") for i in ids], pa.string())]
    return _mapped(encoded, definition, "ids", f"doc_id {kind}, ids binary, decoded string", make)


def encoded_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of the ids and the decoded text of every document."""
    definition = read_vocabulary()
    done = decode(encode(table(spark, tables_dir, "documents"), definition), definition)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
