"""Group texts whose word shingles have a high Jaccard similarity.

Texts with equal shingle sets are one from the start. The others meet in lists:
each set is entered under pairs of shingles that are neighbours in the order of
their hashes, from the lowest on. Single shingles of frequent words turn up in
unrelated texts, the more the larger the corpus is; two together hardly do, so
lists hold similar texts at any size. Two sets of the wanted similarity share a
pair unless no two neighbours among the lowest shingles of their union lie in
both. So many are entered that this has a chance below 1e-8 for any two sets and
happens for none of up to 100 shingles. Shingles that many texts share
(boilerplate) are passed over in favour of rarer ones. Tiny sets, and all sets if
the wanted similarity is low, are entered under single shingles. Texts with much
boilerplate are also entered under as many shingles, rare ones first, as their
size leaves any similar set room to differ. Where no chance may be taken,
``exact`` enters every set that way; long texts then have many more entries.

Of lists with the same members one is kept, and long lists are cut into blocks by
set size, as sets of too different sizes can't be similar. Within a block the
overlaps of a set with all others are counted at once, from what sets it apart
from most of them, so near copies of one text cost little however many there are.
Only links that join groups are returned.

A list of any length is dealt over tasks in blocks. A few of its sets, the
guides, go to every block, so near copies of one text form one group in all of
them. Sets that are still outside the list's main group then visit every block,
which leaves no pair of sets uncompared but those already known to be in one
group.

Cases: a null text, and one without words, has no shingles and links with
nothing. With fewer words than a shingle has, the whole text is one. Repeated
rows are copies, also with equal keys. An empty table gives an empty result.
Columns other than the key and the text are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.stages import staged, table
from quayside.llm.textarrays import Texts, blocks, mixed, windows, words

#: Shingles that a set is entered under where they count singly.
ENTRIES = 16
#: The chance to miss a link that pairs of shingles may leave, and the lowest similarity (percent) they are used for.
MISSED, PAIRED = 1e-8, 80
#: Sets of up to this many shingles may have no pair in common with a similar one.
TINY = 8
#: A shingle is common if this share of all texts has it.
COMMON = 0.001
#: Lists with more members are cut by set size.
LONG_LIST = 1000
#: Sets of a list that one task holds, and those that every block of a list gets, about.
BLOCK, GUIDES = 4096, 16
_SHORT = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_sets(block: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct shingles, in order of both."""
    w = words(block)
    counts = np.bincount(w.text, minlength=len(block.ends))
    hashes = windows(w.hashes, width)
    text = w.text[: len(hashes)]
    within = text == w.text[width - 1 :] if len(hashes) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = (np.cumsum(counts) - counts)[short]
        whole = counts[short].astype(np.uint64)
        for k in range(width - 1):
            there = np.where(k < counts[short], w.hashes[np.minimum(first + k, len(w.hashes) - 1)], np.uint64(0))
            whole = mixed(whole + there * _SHORT[k % len(_SHORT)])
        hashes, text = np.r_[hashes[within], whole], np.r_[text[within], short]
    else:
        hashes, text = hashes[within], text[within]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)]
    return text[new], hashes[new]


def common_shingles(docs: DataFrame, width: int, share: float) -> np.ndarray:
    """Hashes of shingles that about ``share`` of the texts or more have, sorted.

    At most the mean set size over ``share`` of them exist, which bounds what
    reaches the driver and the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shingle_sets(b, width)[1] for b in blocks(batch.column(0))]
            if parts:
                hashes, n = np.unique(np.concatenate(parts), return_counts=True)
                # A shingle that is common in all texts is common in some batch.
                often = n >= max(2, share * batch.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

    least = share * docs.count()
    found = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(found.where(F.col("n") >= max(8.0, least)).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _enough(similarity: int, rare: float) -> int:
    """How many of the lowest shingles hold two neighbours that similar sets share, if ``rare`` of all shingles count."""
    alone = (1 - similarity / 100) / rare
    before, missed, n = 1.0, 1.0, 1
    while missed > MISSED:
        before, missed, n = missed, alone * missed + alone * (1 - alone) * before, n + 1
    return n


def _entries(text: np.ndarray, hashes: np.ndarray, chosen: np.ndarray, paired: bool, singly: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and entry of the pairs of neighbours among the chosen shingles, and of each shingle of texts that enter them ``singly``."""
    text, hashes = text[chosen], hashes[chosen]
    one = singly[text]
    pair = (text[1:] == text[:-1]) & paired
    return np.r_[text[1:][pair], text[one]], np.r_[windows(hashes, 2)[pair], hashes[one]]


def described(docs: DataFrame, width: int, common: np.ndarray, surely: int | None = None, likely: int = 85) -> DataFrame:
    """``doc_id``, set size, a fingerprint of the set and its entries for every text.

    Sets of a similarity of ``likely`` percent or more have an entry in common
    but for a tiny chance; with ``surely``, sets of that similarity always have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    paired = surely is None and likely >= PAIRED
    # Sets with many common shingles have fewer others to share; small sets are to have no chance of a miss.
    few, many = (_enough(likely, 0.9), _enough(likely, 0.6)) if paired else (ENTRIES, ENTRIES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.r_[shared.value, np.uint64(0xFFFFFFFFFFFFFFFF)]
        for batch in batches:
            for block in blocks(batch.column(1)):
                text, hashes = shingle_sets(block, width)
                n_texts = len(block.ends)
                size = np.bincount(text, minlength=n_texts)
                first = np.cumsum(size) - size
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(hashes, out=sums[0, 1:])
                np.cumsum(mixed(hashes), out=sums[1, 1:])
                marks = [(s[first + size] - s[first]).view(np.int64) for s in sums]
                rare = often[np.searchsorted(often, hashes)] != hashes
                upto = np.r_[0, np.cumsum(rare)]
                n_rare = upto[first + size] - upto[first]
                # Rare shingles first, then common ones, both by hash: the same order for all sets.
                rarer = upto[:-1] - upto[first[text]]
                nth = np.where(rare, rarer, n_rare[text] + np.arange(len(hashes)) - first[text] - rarer)
                surest = nth <= (size * (100 - (surely or likely)) // 100)[text]
                if surely is None:
                    lowest = np.where((n_rare < 0.9 * size) | (size <= 100), many, few)
                    singly = size <= TINY if paired else np.ones(n_texts, bool)
                    owner, entries = _entries(text, hashes, rare & (rarer < lowest[text]), paired, singly)
                    # The two kinds of entries overlap, so that similar texts have one in common.
                    surest &= (n_rare < 0.6 * size)[text]
                    owner, entries = np.r_[owner, text[surest]], np.r_[entries, ~hashes[surest]]
                else:
                    owner, entries = text[surest], hashes[surest]
                order = np.argsort(owner, kind="stable")
                offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=n_texts))].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(entries[order].view(np.int64)))
                columns = [batch.column(0).slice(block.first, n_texts), pa.array(size), *map(pa.array, marks), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "mark", "mark2", "entries"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, mark long, mark2 long, entries array<long>")


def _overlaps(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function that tells how many shingles a set, given by its place, shares with each other of ``sets``.

    Shingles that most sets hold are noted where they lack, all others where
    they are. So little is noted of near copies, and counted for each set.
    """
    n = len(sets)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(x) for x in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    held = np.diff(np.r_[starts, len(flat)])
    kind, usual = np.repeat(np.arange(len(starts)), held), 2 * held > n
    there = np.zeros((int(usual.sum()), n), bool)
    common = usual[kind]
    there[(np.cumsum(usual) - 1)[kind[common]], owner[common]] = True
    lacking, without = np.nonzero(~there)
    noted = ~common & (held[kind] > 1)
    note, member = np.r_[kind[noted], len(starts) + lacking], np.r_[owner[noted], without]
    edges = np.flatnonzero(np.r_[True, note[1:] != note[:-1], True][: len(note) + 1])
    by_set = np.argsort(member, kind="stable")
    low, high = (np.repeat(x, np.diff(edges))[by_set] for x in (edges[:-1], edges[1:]))
    ends = np.r_[0, np.cumsum(np.bincount(member, minlength=n))]
    lacks = np.bincount(without, minlength=n)

    def overlaps(i: int) -> np.ndarray:
        own = slice(ends[i], ends[i + 1])
        alike = [member[a:b] for a, b in zip(low[own].tolist(), high[own].tolist())]
        both = np.bincount(np.concatenate(alike), minlength=n) if alike else 0
        return both + len(there) - lacks[i] - lacks

    return overlaps


def _joining(reps: list[int], sets: list[np.ndarray], group: np.ndarray, visitors: int, similarity: int) -> Iterator[tuple[int, int]]:
    """Links to sets of other groups, from the last ``visitors`` sets if there are any, else from all; updates ``group``."""
    entered = len(sets) - visitors
    sizes, overlaps = np.array([len(x) for x in sets]), _overlaps(sets)
    for i in range(entered if visitors else 0, len(sets)):
        both = overlaps(i)[:entered]
        linked = np.flatnonzero(100 * both >= similarity * (sizes[:entered] + sizes[i] - both))
        while len(linked := linked[group[linked] != group[i]]):
            yield reps[i], reps[linked[0]]
            group[group == group[linked[0]]] = group[i]


def _packed(hashes: np.ndarray) -> np.ndarray:
    """The upper six bytes of each hash: enough to tell the shingles of two texts apart."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].copy()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _links_of_block(members: Iterator[tuple], similarity: int) -> Iterator[tuple[int, int]]:
    """Links that join the sets of one block; ``members`` (place, visits, rep, shingles) have visitors last."""
    reps, sets, group = [], [], np.zeros(0, np.int64)
    for visits, some in groupby(members, itemgetter(1)):
        while part := [(rep, _unpacked(shingles)) for _, _, rep, shingles in islice(some, BLOCK if visits else None)]:
            more_reps, more = map(list, zip(*part))
            groups = np.r_[group, np.arange(len(group), len(group) + len(more))]
            yield from _joining(reps + more_reps, sets + more, groups, len(more) if visits else 0, similarity)
            if not visits:
                reps, sets, group = more_reps, more, groups


def _links(members: DataFrame, similarity: int) -> DataFrame:
    """Links within blocks of lists; ``members`` comes sorted by list, part and block, visitors last."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            column = lambda name: batch.column(name).to_pylist()
            yield from zip(zip(column("list"), column("part"), column("block")), column("visits"), column("rep"), column("shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (link for _, block in groupby(rows(batches), itemgetter(0)) for link in _links_of_block(block, similarity))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some)], names=["a", "b"])

    return members.mapInArrow(run, "a long, b long")


def _with_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``wanted`` (doc_id, lists) with the shingle set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                text, hashes = shingle_sets(block, width)
                offsets = np.r_[0, np.cumsum(np.bincount(text, minlength=len(block.ends)))] * 6
                sets = pa.Array.from_buffers(pa.binary(), len(block.ends), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(_packed(hashes).tobytes())])
                part = batch.slice(block.first, len(block.ends))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), sets], names=["rep", "lists", "shingles"])

    joined = wanted.hint("shuffle_hash").join(docs.select("doc_id", "text"), "doc_id").select("doc_id", "lists", "text")
    return joined.mapInArrow(run, f"rep long, lists {wanted.schema['lists'].dataType.simpleString()}, shingles binary")


def _in_blocks(held: DataFrame, similarity: int) -> DataFrame:
    """Links between the sets of ``held`` (list, part, block, visits, n_shingles, rep, shingles) that share a block."""
    place = ["list", "part", "block"]
    return _links(held.repartition(*place).sortWithinPartitions(*place, "visits", "n_shingles", "rep"), similarity)


def _parts(similarity: int) -> Column:
    """The parts of its list that a set belongs to, by its size."""
    # Sets within the wanted similarity are at most one step of this scale apart.
    step = F.floor(F.log(F.col("n_shingles")) / float(np.log(100 / similarity)) + 1e-9).cast("int")
    return F.when(F.col("n") > LONG_LIST, F.array(step, step + 1)).otherwise(F.array(F.lit(0)))


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("rep"), blocks).cast("int")


def _across_blocks(docs: DataFrame, members: DataFrame, groups: DataFrame, width: int, similarity: int, block: int) -> DataFrame:
    """Links that ``groups`` lacks between sets in different blocks of the long lists ``members`` (rep, list, n_shingles, n)."""
    part = ["list", "part"]
    owned = members.withColumn("part", F.explode(_parts(similarity))).join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    owned = staged(owned.select("rep", *part, "n_shingles", F.coalesce("component", "rep").alias("component")), "long-lists")
    tally = owned.groupBy(*part, "component").agg(F.count("*").alias("n"))
    tally = tally.groupBy(*part).agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"), F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    # As a table of its own the short side lets Spark split lists that are very long on the other.
    split = staged(tally.where("groups > 1").select(*part, "main", "blocks"), "lists-of-many-groups")
    place = F.struct(*part, "n_shingles", "blocks", (F.col("component") != F.col("main")).alias("visits"))
    wanted = owned.join(split, part).groupBy(F.col("rep").alias("doc_id")).agg(F.collect_list(place).alias("lists"))
    held = _with_sets(docs, wanted, width).select("rep", "shingles", F.explode("lists").alias("l")).select("rep", "shingles", "l.*")
    own = F.array(F.struct(_own_block(F.col("blocks")).alias("block"), F.lit(False).alias("visits")))
    visited = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.lit(True).alias("visits")))
    stops = F.explode(F.when(F.col("visits"), F.concat(own, visited)).otherwise(own)).alias("stop")
    return _in_blocks(held.select("rep", "shingles", *part, "n_shingles", stops).select("*", "stop.*"), similarity)


def similar_groups(docs: DataFrame, width: int = 4, similarity: int = 85, block: int = BLOCK, exact: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, for every text.

    Two texts link if their sets of ``width``-word shingles have a Jaccard
    similarity of ``similarity`` percent or more. A task compares about
    ``block`` sets of one list at a time; the result doesn't depend on it.
    ``exact`` rules out the tiny chance of a missed link, at a higher cost.
    """
    sets = staged(described(docs, width, common_shingles(docs, width, COMMON), similarity if exact else None, similarity), "shingle-sets")
    mark = ["n_shingles", "mark", "mark2"]
    kinds = staged(sets.where("n_shingles > 0").groupBy(*mark).agg(F.min("doc_id").alias("rep"), F.min_by("entries", "doc_id").alias("entries")), "set-kinds")

    entered = kinds.select("rep", "n_shingles", F.explode("entries").alias("entry"))
    lists = entered.groupBy("entry").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep") % (1 << 40)).alias("h"), F.bit_xor(F.xxhash64("rep")).alias("x")).where("n > 1")
    lists = staged(lists.groupBy("n", "h", "x").agg(F.min("entry").alias("entry")).select("entry", "n"), "shingle-lists")
    members = entered.join(lists, "entry").withColumnRenamed("entry", "list")
    wanted = members.groupBy(F.col("rep").alias("doc_id")).agg(F.collect_list(F.struct("list", "n_shingles", "n")).alias("lists"))
    # Repeated keys may bring other texts; they only add sets to a list.
    held = _with_sets(docs, wanted, width).select("rep", "shingles", F.explode("lists").alias("l")).select("rep", "shingles", "l.*")
    blocks = F.ceil(F.col("n") / block).cast("int")
    guides = F.pmod(F.xxhash64("rep", "list"), F.col("n")) < GUIDES
    every = F.when(guides, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_own_block(blocks)))
    held = held.withColumns({"part": F.explode(_parts(similarity)), "visits": F.lit(False)}).withColumn("block", F.explode(every))
    grouped = components(_in_blocks(held.drop("n"), similarity))
    long = lists.where(F.col("n") > block)
    if not long.isEmpty():
        long = entered.join(long, "entry").withColumnRenamed("entry", "list")
        more = _across_blocks(docs, long, grouped, width, similarity, block)
        grouped = components(more.unionByName(grouped.toDF("a", "b")))

    named = kinds.join(grouped.withColumnRenamed("node", "rep"), "rep", "left").select(*mark, F.coalesce("component", "rep").alias("component_id"))
    return sets.join(named, mark, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return similar_groups(table(spark, tables_dir, "documents"))
