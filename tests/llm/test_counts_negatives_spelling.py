"""Token counts, hard negatives and spelling forms against plain computations on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import hard_negatives, spelling, token_counts
from tests.llm.rows import frame, odd_documents


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


#: Texts made up to have few or misleading places where pieces start.
HARD_TO_SPLICE = ["x" * 5000, "a'" * 900 + "re" * 50, "  " * 3000 + "b", "<|endoftext|>" * 300, "it's <|endo" * 200, "\n \t x" * 500, "日本語" * 900, "!!!'re" * 400, "  \n" * 700, "12 345" * 300]


@pytest.mark.parametrize("chunk,overlap", [(300, 24), (64, 64), (1 << 16, 256)])
def test_token_counts_equal_the_library(spark, chunk, overlap):
    from tokenizers import Tokenizer

    rows = odd_documents() + [(None, t, None, None, None) for t in HARD_TO_SPLICE]
    library = Tokenizer.from_str(definition())
    expected = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    counted = token_counts.count_tokens(frame(spark, rows), definition(), chunk, overlap)
    assert Counter(map(tuple, counted.collect())) == expected


def test_each_word_is_encoded_once():
    encoder, encoded = token_counts.ChunkEncoder(definition()), []

    class Library:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    library, encoder.library = encoder.library, Library()
    texts = pa.array(["one two  two\nthree", None, "", " two two one"] * 50)
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts.to_pylist()]
    assert encoder.counts(texts).tolist() == expected
    assert encoder.counts(texts[1:]).tolist() == expected[1:]
    assert sorted(encoded) == sorted(["one", " two", "  two", "\nthree", " one"])


def test_texts_are_cut_where_pieces_start():
    """Texts made up of every kind of white space, special tokens and what sticks to them."""
    encoder, rng = token_counts.ChunkEncoder(definition()), random.Random(5)
    parts = [*" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\ufeff", *"aé日1!'s.", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20_000)]
    assert encoder.counts(pa.array(texts)).tolist() == [len(encoder.library.encode(t, add_special_tokens=False)) for t in texts]


def test_token_counts_of_an_empty_table(spark):
    assert token_counts.count_tokens(frame(spark, []), definition()).collect() == []


def test_vocabularies_that_change_texts_are_refused():
    changed = definition().replace('"normalizer":null', '"normalizer":{"type":"Lowercase"}').replace('"normalizer": null', '"normalizer": {"type": "Lowercase"}')
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.ChunkEncoder(changed)


def vectors(n: int = 700, size: int = 12) -> list[tuple]:
    rng = np.random.default_rng(7)
    rows = [(i, rng.standard_normal(size).round(3).tolist(), int(rng.integers(4))) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(30)]  # copies: their scores tie
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * size, [None] * size, [nan] * size, [inf] + [1.0] * (size - 1), [1.0, 2.0]]
    rows += [(n + 30 + i, v, 1) for i, v in enumerate(odd)] + [(n + 40, rows[1][1], None), (None, rows[1][1], 1), (n + 50, [1.0, 3.0], 1), (n + 51, [0.6, 1.0], 2), rows[5], rows[10]]
    return rows


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    kept = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = (label, np.floor(256 * np.array(v)))
    out = set()
    for a in (i for i in kept if i % every == 0):
        others = [(-int(v @ kept[a][1]), i, label) for i, (label, v) in kept.items() if i != a and len(v) == len(kept[a][1])]
        others.sort()
        for p, i, _ in [o for o in others if o[2] == kept[a][0]][:5]:
            inside = [o for o in others if o[2] != kept[a][0] and -30 * p <= -100 * o[0] <= -90 * p]
            out |= {(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(inside[:10], 1)}
    return out


@pytest.mark.parametrize("block,page", [(1024, 8192), (20, 7)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block, page):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "PAGE", page)
    rows = vectors()
    table = frame(spark, rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_negatives(rows, 10)


def test_no_vectors_have_no_negatives(spark):
    table = frame(spark, [], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.random(8) * 0.1 + np.eye(8)[i % 8] * 9).tolist(), i % 2) for i in range(800)]
    blocks = hard_negatives.in_blocks(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 256)
    zones = hard_negatives.zone_maps(blocks)[8]
    lowest, highest = zones.scores(np.eye(8) * 2304)
    scores = {b: [] for b in zones.blocks.tolist()}
    for r in blocks.collect():
        scores[r.block].append(np.frombuffer(r.vector) * 2304)
    for at, block in enumerate(zones.blocks.tolist()):
        assert (lowest[:, at] <= np.min(scores[block], 0)).all() and (np.max(scores[block], 0) <= highest[:, at]).all()
    assert (highest < 0.5 * 2304**2).mean() > 0.5


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    places = hard_negatives.hilbert_places(grid, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def misspelt_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(60)]
    words += ["a" * k for k in range(5, 12)] + ["z" * 900, "z" * 901, "Capital", "capitaL", "éapital"]
    texts = []
    for word in words:
        for _ in range(rng.choice([1, 2, 3, 40])):
            texts.append(f"{word}, {rng.choice(words)}9{rng.choice(words)} of×it")
        k = rng.randrange(len(word))
        texts += [word[:k] + rng.choice(["", "b", word[k] * 2]) + word[k + 1 :]] * 2
    return texts + [None, "", " \n", "12 345"]


def test_groups_are_compared_whole_however_they_come(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 9)
    words = sorted({"".join(random.Random(i).choices("ab", k=5 + i % 3)) for i in range(300)})
    table = spark.createDataFrame([(w, 1 + i) for i, w in enumerate(words)], "word string, n long").coalesce(1)
    rows = spelling.by_halves(table, 5).coalesce(1).sort("shorter", "backwards", "half", "part", F.desc("held")).toArrow()

    def found(batch_rows: int) -> Counter:
        near = Counter()
        for batch in spelling.neighbours(iter(rows.to_batches(batch_rows))):
            for r in batch.to_pylist():
                near[r["word"]] += r["n_near"]
        return near

    expected = Counter({w: sum(one_edit(w, v) for v in words) for w in words})
    assert found(100_000) == expected
    for name, value in {"ROWS": 16, "PAGE": 5}.items():
        monkeypatch.setattr(spelling, name, value)
    assert found(7) == expected


@pytest.mark.parametrize("held", [20_000, 3])
def test_spelling_forms_equal_a_full_comparison(spark, monkeypatch, held):
    monkeypatch.setattr(spelling, "HELD", held)
    texts = misspelt_texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 4 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 3 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    got = spelling.spelling_forms(frame(spark, [(t,) for t in texts], "text string"), shortest=4, ratio=3).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert form and any(form.get(v) for v in form.values())


def test_spelling_forms_of_an_empty_table(spark):
    assert spelling.spelling_forms(frame(spark, [], "text string")).collect() == []
