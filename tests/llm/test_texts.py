"""Operators on texts against plain versions of themselves."""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import bpe, jaccard, language_model, licences, mixing, quality, repeats, toxicity
from tests.llm.rows import SCHEMA, WORD, frame, lowered_words, odd_documents


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, rows):
    def expected(text):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed

    got = quality.measured(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], *expected(r[1])) for r in rows)


def test_quality_cutoffs_hold_their_guarantee(spark):
    # Made up: good texts are below 0.1 but for a few, bad ones above 0.3.
    marks = [("en", True, 0.01 if i % 500 else 0.5) for i in range(8000)] + [("en", False, 0.35)] * 300 + [("few", True, 0.01), ("few", False, 0.9), (None, True, 0.0)]
    df = spark.createDataFrame(marks, "stratum string, good boolean, symbol_share double")
    got = {r[0]: r[1] for r in quality.select_cutoffs(df, rules=["symbol_share"], max_false_rejections=0.01).collect()}
    assert got == {"en": 0.3}
    k, n, p = 7, 1000, 0.02
    tail = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
    assert math.exp(tail) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_quality_cutoffs_need_few_labels(spark):
    # Made up: 230 good texts in each of four languages; in "de" every tenth has many capitals.
    good = [(s, True, 0.0, 0.03, 0.5 if s == "de" and i % 10 == 0 else 0.03, 0.0, 0.0) for s in ("de", "en", "es", None) for i in range(230)]
    bad = [(s, False, 0.3, 0.3, 0.02, 0.0, 0.0) for s in ("de", "en", "es", None) for _ in range(30)]
    few = [("few", i < 100, 0.0 if i < 100 else 0.3, 0.0, 0.0, 0.0, 0.0) for i in range(130)]
    df = spark.createDataFrame(good + bad + few, "stratum string, good boolean, " + ", ".join(f"{r} double" for r in quality.RULES))
    found = quality.select_cutoffs(df)
    assert {r.stratum for r in found.collect()} == {"de", "en", "es", None}
    kept = quality.judged(df.withColumn("base_failed", F.lit(False)), found).groupBy("stratum", "good").agg(F.count_if("kept").alias("n")).collect()
    assert {(r.stratum, r.good): r.n for r in kept} == {(s, g): 230 * g for s in ("de", "en", "es", None) for g in (True, False)} | {("few", True): 100, ("few", False): 30}


def test_quality_of_all_and_of_nothing(spark, docs, none, rows):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id long, quality int")
    assert quality.judge_documents(docs, labels).count() == len(rows)
    assert quality.judge_documents(none, labels).count() == 0


def test_mix_meets_its_targets(docs, rows, none):
    sizes = mixing.sized(docs, 0).cache()
    got = mixing.planned(sizes, mixing.mixing_plan(sizes)).collect()
    assert len(got) == len(rows)
    own = Counter()
    for r in rows:
        own[r[3]] += len(WORD.findall(r[1] or ""))
    # Sharing out again until no source is above its limit.
    order, weight = sorted(own, key=lambda s: (s is None, s or "")), {}
    for i, s in enumerate(order):
        weight[s] = (3, 1, 2)[i % 3]
    left, free, target = 1.5 * sum(own.values()), set(own), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * own[s]}
        for s in full or free:
            target[s] = 2 * own[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == own[r.source] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 3 for s in own)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.select("source", "text").collect():
        words[r.source] += len(WORD.findall(r.text or ""))
    assert words == taken
    assert mixing.mix(none).count() == 0


def test_repeats_against_every_window(docs, rows, none):
    width, seen = 200, Counter()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for _, b in texts:
        seen.update(b[i : i + width] for i in range(len(b) - width + 1))
    expected = Counter()
    for key, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - width + 1):
            if seen[b[i : i + width]] > 1:
                gone[i : i + width] = True
        kept = np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        expected[key, kept, int((gone[1:] & ~gone[:-1]).sum()) + int(gone[0])] += 1
    got = Counter((r.doc_id, bytes(r.text or b""), r.removed.n_spans) for r in repeats.without_repeats(docs).collect())
    assert got == expected
    whole = repeats.without_repeats(docs, whole_characters=True)
    assert whole.where(~F.is_valid_utf8(F.col("text").cast("string"))).count() == 0
    assert repeats.without_repeats(none).count() == 0


def test_similar_groups_against_all_pairs(docs, rows, none, monkeypatch):
    sets = {}
    for r in rows:
        w = lowered_words(r[1])
        sets[r[0]] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    expected = Counter((r[0], len(sets[r[0]]), group[r[0]]) for r in rows)
    assert Counter(map(tuple, jaccard.similar_groups(docs).collect())) == expected
    assert Counter(map(tuple, jaccard.similar_groups(docs, exact=True).collect())) == expected
    # Lists that are dealt over several blocks give the same groups, with and without guides.
    monkeypatch.setattr(jaccard, "LONG_LIST", 3)
    for guides in (1, 0):
        monkeypatch.setattr(jaccard, "GUIDES", guides)
        assert Counter(map(tuple, jaccard.similar_groups(docs, block=2).collect())) == expected
    assert jaccard.similar_groups(none).count() == 0


@pytest.mark.parametrize("common", [0, 40, 400])
def test_exact_entries_meet_at_the_lowest_similarity(spark, common):
    """Sets whose every difference comes first in the order of entries still share one."""
    words = [f"w{i}" for i in range(400)]
    hashes = lambda text: jaccard.shingle_sets(next(iter(jaccard.blocks(pa.array([text])))), 1)[1]
    of = {int(hashes(w)[0]): w for w in words}
    often = np.array(sorted(of)[:common], np.uint64)
    order = sorted(of, key=lambda h: (h in set(often.tolist()), h))
    # 60 words of 400 are in one text alone: those that are entered first.
    texts = [" ".join(of[h] for h in part) for part in (order, order[60:])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    entries = {r.doc_id: r.entries for r in jaccard.described(rows, 1, often, surely=85).collect()}
    assert len(entries[0]) == 61 and len(set(entries[0]) & set(entries[1])) == 1


def test_only_similar_texts_meet_in_lists(spark):
    """Texts of few frequent words, made up for the test, share single shingles by chance."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(20)], k=100)) for _ in range(400)]
    near = texts[0].split()
    near[50] = "other"
    rows = spark.createDataFrame(list(enumerate([*texts, " ".join(near)])), "doc_id long, text string")
    entries = {r.doc_id: set(r.entries) for r in jaccard.described(rows, 4, np.zeros(0, np.uint64)).collect()}
    assert entries[0] & entries.pop(400)
    turned_up = Counter(e for own in entries.values() for e in own)
    assert sum(n > 1 for n in turned_up.values()) < 0.001 * len(turned_up)


def test_overlaps_of_near_copies_and_others():
    rng = np.random.default_rng(4)
    base = np.arange(300, dtype=np.uint64)
    sets = [np.union1d(rng.choice(base, 280, replace=False), rng.integers(300, 400, 15, dtype=np.uint64)) for _ in range(30)]
    sets += [np.arange(5000, 5040, dtype=np.uint64), np.arange(5030, 5050, dtype=np.uint64), base[:1]]
    overlaps = jaccard._overlaps(sets)
    for i, x in enumerate(sets):
        assert np.delete(overlaps(i), i).tolist() == [len(np.intersect1d(x, y)) for j, y in enumerate(sets) if j != i]


def test_language_model_counts_and_prediction(docs, rows, none):
    counts, total = Counter(), 0
    for r in rows:
        if r[0] % 7 != 2:
            counts.update([*lowered_words(r[1]), None])
    total, scale = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    got = language_model.score_documents(docs, F.col("doc_id") % 7 != 2, states=3, rounds=1).dropDuplicates(["doc_id"]).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(texts)
    for r in got:
        tokens = [*lowered_words(texts[r.doc_id]), None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 7 == 2, len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / scale) for t in tokens))
        assert -math.inf < r.score < 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(0)
    dirichlet = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = language_model.Model(dirichlet(3), dirichlet(3, 3), dirichlet(3, 6).T)
    ids = [np.array(x, np.uint16) for x in ([1], [0, 5, 2, 2], [3, 3])]
    expected = []
    for x in ids:
        paths = np.indices((3,) * len(x)).reshape(len(x), -1).T
        expected.append(sum(model.start[p[0]] * math.prod(model.change[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[t, s] for t, s in zip(x, p)) for p in paths))
    assert language_model.sequence_scores([x.tobytes() for x in ids], model) == pytest.approx(np.log10(expected))


@pytest.mark.parametrize("held", [1, 50, 1 << 19])
def test_training_counts_are_those_of_whole_texts(monkeypatch, held):
    monkeypatch.setattr(language_model, "HELD", held)
    rng = np.random.default_rng(5)
    dirichlet = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1] or None)
    model = language_model.Model(dirichlet(3), dirichlet(3, 3), dirichlet(3, 6).T)
    texts = [rng.integers(6, size=n).astype(np.uint16) for n in (1, 200, 7, 7, 90)]
    start, change, emission, likelihood = np.zeros(3), np.zeros((3, 3)), np.zeros((6, 3)), 0.0
    for x in texts:  # unscaled, token by token
        forward, backward = [model.start * model.emit[x[0]]], [np.ones(3)]
        for token in x[1:]:
            forward.append(forward[-1] @ model.change * model.emit[token])
        for token in x[:0:-1]:
            backward.insert(0, model.change @ (model.emit[token] * backward[0]))
        total = forward[-1].sum()
        likelihood += np.log(total)
        start += forward[0] * backward[0] / total
        for t, token in enumerate(x):
            emission[token] += forward[t] * backward[t] / total
            if t:
                change += np.outer(forward[t - 1], model.emit[token] * backward[t]) * model.change / total
    totals = [0, 0, 0, 0]
    for group in language_model._groups([x.tobytes() for x in texts]):
        totals = [a + b for a, b in zip(totals, language_model.expected_counts(group, model))]
    for got, expected in zip(totals, (start, change, emission, likelihood)):
        assert got == pytest.approx(expected)
    assert list(language_model._groups([])) == []


def test_bpe_agrees_with_the_library(docs, rows, none):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    definition = bpe.read_vocabulary()
    library = tokenizers.Tokenizer.from_str(definition)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, definition), definition).collect()}
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        assert np.frombuffer(got[r[0]].ids, "<u4").tolist() == ids
        assert got[r[0]].decoded == library.decode(ids, skip_special_tokens=False)
    coder = bpe.WordBpe(definition)
    for text in ("it's <|endoftext|>DON'T", "ΣΟΦΟΣ İ", "ab" * 3000, "café １２", "\x1cq r"):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.encode(none, definition).count() == 0


def test_rank_tree_finds_the_leftmost_lowest():
    rng = np.random.default_rng(1)
    ranks = rng.integers(0, 50, 3000).tolist()
    tree = bpe.RankTree(list(ranks))
    for _ in range(500):
        assert tree.lowest() == (min(ranks), ranks.index(min(ranks)))
        at, rank = int(rng.integers(3000)), int(rng.integers(60))
        ranks[at] = rank
        tree.change(at, rank)


def test_toxicity_learns_disguised_insults(spark, none):
    # Made up: "blorgface" and "snazzwit" are the insults; held-out texts disguise them.
    import random

    rng = random.Random(2)
    clean = lambda: [("".join(rng.choices(["ta", "re", "in", "co", "el"], k=rng.randint(1, 4)))) for _ in range(40)]
    rows = []
    for i in range(600):
        words = clean()
        if i % 5 == 0:
            words[7] = rng.choice(["blorgface", "snazzwit"] if i < 500 else ["blorg.face", "snaz-zwit", "blorgfacce", "snazzwiit"])
        rows.append((i, " ".join(words), None, None, 0))
    spaced = ["b l o r g f a c e", "s n a z z w i t", "sn az zw it", "b lo r gf a ce"]
    harmless = ["t a r e i n c o", "e l", "i n c o r e", "c o t a"]
    rows += [(600 + i, " ".join([*clean(), (harmless, spaced)[i % 2][i // 2 % 4], *clean()]), None, None, 0) for i in range(80)]
    rows += [(900, None, None, None, 0), (901, "", None, None, 0)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.trained(docs, labels)).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 5 == 0) for i in range(500, 600)]) >= 0.95
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 1) for i in range(600, 680)]) >= 0.95
    assert got[900] < 0.5 and got[901] < 0.5
    assert toxicity.scored(none, toxicity.trained(none, labels)).count() == 0


def test_licence_notices(spark, docs, rows, none):
    texts = ["Some prose.\nlicensed under the APACHE license version 2.0\nmore", "Released under the MIT License.", "Licensed under CC BY-NC 4.0.\nReleased under the MIT license", "Licensed to nobody", None, "MIT"]
    got = licences.scan_licences(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licence for r in got] == ["Apache-2.0", "MIT", "CC-BY-NC-4.0 (short)", None, None, None]
    assert [m.licence for m in got[2].matches] == ["CC-BY-NC-4.0 (short)", "MIT"]
    assert licences.scan_licences(docs).count() == len(rows) and licences.scan_licences(none).count() == 0


def test_licence_notices_within_other_text(spark):
    code = "\n".join(f"value_{i} = compute({i})" for i in range(60))
    texts = {name: "\n".join(f" * {line}" for line in textwrap.wrap(notice, 60)) + "\n" + code for name, notice in licences.NOTICES.items()}
    texts["MIT"] = "Copyright (c) 2021 Example Inc. Released under the MIT License. " + code
    got = licences.scan_licences(spark.createDataFrame([*texts.items(), (None, code)], "doc_id string, text string")).collect()
    # The long Apache notice begins with the short one, so both are there in full.
    assert {r.doc_id for r in got if r.doc_id in [m.licence for m in r.matches if m.similarity == 1]} == set(texts)
    assert {r.licence for r in got if not r.doc_id} == {None}
    assert all(len({m.licence for m in r.matches}) == len(r.matches) for r in got)


def test_licences_keep_their_own_names(spark):
    """Every notice under its own licence's name, wrapped and within other text; a plain Dice comparison agrees."""
    code = "\n".join(f"value_{i} = compute({i})" for i in range(60))
    notices = licences.NOTICES
    texts = {name: "\n".join(f" * {line}" for line in textwrap.wrap(notice, 60)) + "\n" + code for name, notice in notices.items()}
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame([*texts.items()], "doc_id string, text string")).collect()}
    licence = lambda name: name.split(" (")[0]
    assert {name: licence(r.licence) for name, r in got.items()} == {name: licence(name) for name in notices}
    assert {name for name, r in got.items() if {licence(m.licence) for m in r.matches} != {licence(name)}} == set()

    def pairs(text: str) -> set[tuple]:
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        return set(zip(words, words[1:]))

    dice = lambda a, b: 2 * len(a & b) / (len(a) + len(b))
    for name, notice in notices.items():
        assert licence(name) in {licence(n) for n in notices if dice(pairs(notices[n]), pairs(notice)) == 1}


def test_unknown_versions_are_no_match(spark):
    texts = ["This work is licensed under the GNU General Public License, version 9.", "Licensed under CC BY-NC 2.0.", "Licensed under the Apache License, Version 1.1."]
    got = licences.scan_licences(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.licence for r in got} == {None}


def test_repeated_rows_score_like_single_ones(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 4)  # so that most words are rare
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "a b c d e f g"), (3, "a a b h")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 9, rounds=1)
    got = {tuple(r[2:]) for r in scored.collect() if r.doc_id < 3}
    assert len(got) == 1 and scored.where("doc_id < 3 AND n_known = 8").count() == 3
