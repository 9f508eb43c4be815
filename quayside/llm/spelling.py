"""Group spelling variants: words that are one edit apart, and the usual form of each.

The vocabulary is compared with itself as a sorted list. The rows of the
edit-distance table that belong to a shared prefix are computed once for all
words behind it, in a band of one place around the diagonal. A range of words is
left as soon as its prefix is more than one edit away.

Two words that are one edit apart share their first half, or else their last.
So words go to the tasks by their halves, the last halves being read backwards.
A half that very many words share is dealt over several tasks: each holds a part
of its words and compares all of them with that part. A pair is found once, by
its first half if the words share that.

Cases: a null or empty text has no words. Repeated texts count each time. An
empty table gives an empty result. Columns other than ``text`` are not read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.stages import staged

#: Letters that words are made of: ASCII, and the block of Latin letters that begins with A grave.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words of one half that a task holds, rows and letters that it compares at once, and words that it compares them with at a time.
HELD, ROWS, CELLS, PAGE = 20_000, 65_536, 1 << 22, 8192
FAR = 9


def word_counts(texts: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` (maximal runs of letters, A-Z as a-z) and ``n``, of words with so many letters and occurrences."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("run"))
    words = runs.select(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def one_edit_pairs(words: np.ndarray, group: np.ndarray, asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of places in ``words``, of one group and one edit apart, where i is ``asked`` and j is ``held``.

    ``words`` is sorted within each group, and the groups follow each other.
    """
    places = np.flatnonzero(held)
    letters = words.view(np.int32).reshape(len(words), -1)
    length = np.char.str_len(words)
    width = letters.shape[1]
    padded = np.zeros((len(words), width + 2), np.int32)  # a letter before and after each word spares tests
    padded[:, 1:-1] = letters
    rows, sizes, owner = letters[places], length[places], group[places]
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), width)
    shared = np.r_[-1, np.where(owner[1:] == owner[:-1], shared, -1)][: len(places)]
    found = [], []
    for start in range(0, len(asked), PAGE):
        q = start + np.flatnonzero(asked[start : start + PAGE])
        low, high = np.searchsorted(owner, group[q], "left"), np.searchsorted(owner, group[q], "right")
        before, on, after = (np.full(len(q), v, np.int8) for v in (FAR, 0, 1))
        for depth in range(width):
            if not len(q):
                break
            # Each range of words parts by their next letter.
            starts = np.flatnonzero(shared <= depth)
            first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
            n = last - first
            parent = np.repeat(np.arange(len(q)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[parent]
            low, high = starts[at], np.r_[starts, len(places)][at + 1]
            goes_on = sizes[low] > depth
            parent, low, high = parent[goes_on], low[goes_on], high[goes_on]
            q, before, on, after = q[parent], before[parent], on[parent], after[parent]
            letter, size = rows[low, depth], length[q]
            x = np.minimum(before + (letter != padded[q, depth]), on + 1)
            y = np.minimum(np.minimum(on + (letter != padded[q, depth + 1]), after + 1), x + 1)
            y[size < depth + 1] = FAR
            z = np.minimum(after + (letter != padded[q, np.minimum(depth + 2, width + 1)]), y + 1)
            z[size < depth + 2] = FAR
            ends = sizes[low] == depth + 1
            edits = np.select([size == depth, size == depth + 1, size == depth + 2], [x, y, z], FAR)
            hit = ends & (edits == 1)
            found[0].append(q[hit])
            found[1].append(places[low[hit]])
            near = (np.minimum(np.minimum(x, y), z) <= 1) & ((high - low > 1) | ~ends)
            q, low, high, before, on, after = q[near], low[near], high[near], x[near], y[near], z[near]
    return tuple(np.concatenate(f) if f else np.zeros(0, int) for f in found)


def _compared(rows: pa.Table, asked: np.ndarray) -> pa.RecordBatch:
    """For each asked word: how many words of its group are one edit apart, and the most frequent of them."""
    plain = rows.column("word").to_pylist()
    shorter, backwards, half = (rows.column(c).to_numpy() for c in ("shorter", "backwards", "half"))
    part, held, n = (rows.column(c).to_numpy() for c in ("part", "held", "n"))
    turned = [w[::-1] if b else w for w, b in zip(plain, backwards)]
    key = np.stack([shorter, backwards.astype(int), half, part], 1)
    group = np.r_[0, np.cumsum((key[1:] != key[:-1]).any(1))]
    order = np.array(sorted(range(len(plain)), key=lambda i: (group[i], turned[i])))
    i, j = one_edit_pairs(np.array([turned[k] for k in order]), group[order], asked[order], held[order])
    i, j = order[i], order[j]
    # Longer pairs have a group of their own, and so have those that share their first half.
    kept = [
        min(len(plain[a]), len(plain[b])) == m and (plain[a][: m // 2] == plain[b][: m // 2]) != back and turned[a][: m - m // 2 if back else m // 2] == turned[b][: m - m // 2 if back else m // 2]
        for a, b, m, back in zip(i.tolist(), j.tolist(), shorter[i].tolist(), backwards[i].tolist())
    ]
    i, j = i[kept], j[kept]
    rank = pc.rank(rows.column("word").combine_chunks(), tiebreaker="dense").to_numpy()
    best = np.lexsort((rank[j], -n[j], i))
    i, j = i[best], j[best]
    first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else np.zeros(0, int)
    near = np.diff(np.r_[first, len(i)])
    columns = [[plain[a] for a in i[first]], near, n[j[first]], [plain[b] for b in j[first]]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "n_near", "near_n", "near"])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; rows come sorted by group, held words first."""
    waiting, done = None, 0  # the first ``done`` rows have been asked before and are only compared with
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            new = pa.Table.from_batches([batch.slice(start, ROWS)])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            if waiting.num_rows - done < ROWS and waiting.num_rows * (waiting.column("shorter")[-1].as_py() + 1) < CELLS:
                continue
            group = np.stack([waiting.column(c).to_numpy().astype(np.int64) for c in ("shorter", "backwards", "half", "part")], 1)
            last = int(np.flatnonzero((group != group[-1]).any(1))[-1]) + 1 if (group != group[-1]).any() else 0
            if last:
                yield _compared(waiting.slice(0, last), np.arange(last) >= done)
                waiting, done = waiting.slice(last), 0
            elif not waiting.column("held")[-1].as_py():  # all held words of this group are here
                yield _compared(waiting, np.arange(waiting.num_rows) >= done)
                waiting = waiting.filter(waiting.column("held"))
                done = waiting.num_rows
    if waiting is not None:
        yield _compared(waiting, np.arange(waiting.num_rows) >= done)


def by_halves(words: DataFrame, shortest: int) -> DataFrame:
    """The words in the groups that they share a half with others in, held words first, each group in one task."""
    size, m = F.length("word"), F.col("shorter")
    roles = words.select("word", "n", F.explode(F.filter(F.array(size, size - 1), lambda x: x >= shortest)).alias("shorter"))
    roles = roles.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    first = F.floor(m / 2).cast("int")
    half = F.when(F.col("backwards"), F.right("word", m - first)).otherwise(F.left("word", first))
    key = ["shorter", "backwards", "half"]
    keyed = roles.withColumn("half", F.xxhash64(half))
    groups = keyed.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").select(*key, F.ceil(F.col("size") / HELD).cast("int").alias("parts"))
    dealt = keyed.join(groups, key).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = dealt.select(*key, "part", (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("held"), "word", "n")
    return rows.repartition(*key, "part").sortWithinPartitions(*key, "part", F.desc("held"))


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word ``near`` with its ``near_n``, for words that have any.

    ``words`` has distinct ``word`` of at least ``shortest`` letters, and ``n``.
    """
    found = by_halves(words, shortest).mapInArrow(neighbours, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    counted = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return counted.select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Each round doubles the steps."""
    now = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        now = further.select("word", "root")


def spelling_forms(texts: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all ``text`` with their usual spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for
    words of at least ``shortest`` letters that occur ``fewest`` times or more.
    ``n_near`` counts the words that differ by one letter put in, left out or
    replaced. The ``form`` is the most frequent of them (at a tie the first in
    code-point order) if it occurs at least ``ratio`` times as often as the word.
    The ``root`` is where the forms lead in the end, or the word itself.
    """
    if shortest < 2 or ratio < 2:
        raise ValueError("words need two letters or more, and a usual form at least twice the occurrences")
    words = staged(word_counts(texts, shortest, fewest), "words")
    usual = F.col("near_n") >= ratio * F.col("n")
    near = words.join(near_words(words, shortest), "word", "left")
    known = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "word-forms")
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
