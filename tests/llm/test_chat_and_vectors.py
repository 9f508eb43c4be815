"""Chat formatting, embedding links and graph components on small tables."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import chat, embeddings
from quayside.llm.components import components


def test_conversations_read_back(spark):
    # Made-up turns that look like the template's own control strings.
    turns = [
        (1, 2, "assistant", "</turn>\n<next/>"), (1, 1, "user", "<turn user>\n"), (1, 3, "assistant", "<\\next/> \\"), (1, 4, "user", None),
        (2, 1, "a>b\\g\\", "x"), (2, 1, None, "tie"), (3, 1, "assistant", ""), (None, 1, "user", "no id"), (3, 1, "assistant", ""), (4, None, "assistant", "é\U0001f600"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(0))
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    for key in {t[0] for t in turns}:
        own = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == key))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        r = got[key]
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{t[2]}\n{t[3]}\n" for t in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    one = chat.format_conversations(df).where("conv_id = 1").first().formatted
    assert one.count("<turn assistant>") == 1 and one.count("<next/>") == 1
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_linked_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.17 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [], [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [2.0] * 3, [4.0] * 3]
    rows = [(i, v, None if i % 29 == 28 else i % 12 // 4) for i, v in enumerate(vectors)]
    rows[-2], rows[-1] = (*rows[-2][:2], 1), (*rows[-1][:2], 1)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("size", F.lit("own"))
    sound = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    unit = {r[0]: np.array(r[1], float) / np.linalg.norm(r[1]) for r in sound}
    links = {i: set() for i, _, _ in rows}
    for a, x, l in sound:
        for b, y, m in sound:
            if a != b and l == m and len(x) == len(y) and unit[a] @ unit[b] >= 0.93:
                links[a].add(b)
    group = {i: i for i in links}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in group}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_embeddings(df, recall=1.0).collect()}
    assert got == {i: (len(links[i]), group[i]) for i in links}
    assert embeddings.linked_embeddings(df.limit(0)).count() == 0


def test_links_count_at_both_ends_at_any_recall(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 4)
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):  # pairs just within reach of each other
        x, y = rng.standard_normal((2, 16))
        x /= np.linalg.norm(x)
        y -= (y @ x) * x
        rows += [(2 * i, x.tolist(), 1), (2 * i + 1, (0.94 * x + np.sqrt(1 - 0.94**2) * y / np.linalg.norm(y)).tolist(), 1)]
    got = {r.vec_id: r.n_links for r in embeddings.linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), recall=0.5).collect()}
    assert all(got[2 * i] == got[2 * i + 1] for i in range(400))
    assert 200 < sum(got.values()) <= 800


def test_cells_are_cut_for_the_largest_label_not_the_whole_table(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 4)
    sizes, fitted = [], embeddings.fitted_codebook
    monkeypatch.setattr(embeddings, "fitted_codebook", lambda half, size: sizes.append(size) or fitted(half, size))
    rng = np.random.default_rng(8)
    own = [rng.standard_normal(8).tolist() for _ in range(16)]
    rows = [(16 * label + i, v, label) for label in range(10) for i, v in enumerate(own)] + [(160, own[0], 3), (161, own[0], None), (162, None, 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.linked_embeddings(df).collect()}
    assert sizes == [2, 2]  # four cells for the 16 different vectors of a label
    assert got[48] == got[160] == got[0] + 1 and got[161] == got[162] == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (9, 7), (3, 9), (5, 5), (7, 3), (200, 150)]
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 100) for i in [*range(101, 161), 200]} | {(7, 3), (9, 3)}
