"""Documents that share most of their word shingles, found by joining the sets in prefix trees.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is ``PERCENT`` or
more. All such links count, without sampling or thresholds on the way:

1. Of every set, a quarter is looked at first: its shingles with the lowest hashes. Linked sets have at
   least a twentieth of their size in common there, so one count settles most documents.
2. The rest are put into a global order, rare shingles first. Linked sets must share one of their first
   few; sets connected by such shared ones make up a neighbourhood.
3. The sets of a neighbourhood are joined in a trie whose paths hold frequent shingles first, so that
   copies share long paths. A set walks down the trie, adding up its overlap with whole subtrees, and
   leaves those whose remaining length cannot make up for what is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.bit_table import bit_table, marked
from faresettle.llm.components import components
from faresettle.llm.words import chunks, find_words, mix, segment_hashes
from faresettle.session import checkpointed

SHINGLE = 5
PERCENT = 80
#: Part of a set that is looked at first, in per cent. What it has beyond 100 - ``PERCENT`` is shared by linked sets.
FIRST_LOOK = 25
#: Shingles in one block of a neighbourhood; larger neighbourhoods are split into blocks.
BLOCK_SHINGLES = 4_000_000
#: Bits for each shingle in the table of those that several sets have.
BITS_EACH = 8


@dataclass
class Sets:
    """Sets of distinct shingles of a chunk's texts, each in order of hash: members, bounds, and a hash of each set."""

    members: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> Sets:
    """The set of each text, with A-Z in lower case; all words of a shorter text are one shingle."""
    words = find_words(data, bounds, lower=True)
    at, hashes = words.grams(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    text = np.concatenate([words.text[at], short])
    hashes = np.concatenate([hashes, segment_hashes(words.hashes, words.first[short], words.first[short + 1])])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = (np.diff(text, prepend=-1) != 0) | (np.diff(hashes, prepend=np.uint64(0)) != 0)
    text, hashes = text[new], hashes[new]
    limits = np.searchsorted(text, np.arange(len(bounds)))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    return Sets(hashes, limits, mix(total[limits[1:]] - total[limits[:-1]] + np.diff(limits).astype(np.uint64)))


def _lists(members: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(members.view(np.int64)))


def _first_looks(shared=None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Id, key, size and first look of each text's set; with a table ``shared``, only the shingles that it marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                sets = shingle_sets(data, bounds)
                sizes = np.minimum(sets.sizes, sets.sizes * FIRST_LOOK // 100 + 1)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                members = sets.members[np.repeat(sets.bounds[:-1] - ends[:-1], sizes) + np.arange(ends[-1])]
                if shared:
                    kept = marked(shared.value, members)
                    members, ends = members[kept], np.concatenate([[0], np.cumsum(kept)])[ends]
                keys = pa.array(sets.keys.view(np.int64), mask=sets.sizes == 0)
                columns = [batch.column(0).slice(row, end - row), keys, pa.array(sets.sizes, pa.int32()), _lists(members, ends)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "size", "shingles"])

    return run


def _whole_sets(chosen) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Key, size and shingles of the texts whose hashed id is in the table ``chosen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).filter(pa.array(marked(chosen.value, batch.column(0).to_numpy())))
            for _, _, data, bounds in chunks(texts):
                sets = shingle_sets(data, bounds)
                columns = [pa.array(sets.keys.view(np.int64)), pa.array(sets.sizes, pa.int32()), _lists(sets.members, sets.bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "size", "shingles"])

    return run


def likely_sets(source: DataFrame, known: DataFrame) -> DataFrame:
    """Keys of the sets of ``source`` (id, text) that share enough of their first look with others.

    ``known`` (key, size) has a row for each text. Equal sets count together.
    """
    context, id_type = source.sparkSession.sparkContext, source.schema["id"].dataType.simpleString()

    def rows(shared=None) -> DataFrame:
        looked = source.mapInArrow(_first_looks(shared), f"id {id_type}, key long, size int, shingles array<long>")
        return looked.where("key IS NOT NULL").select("key", F.explode("shingles").alias("hash"))

    common = rows().groupBy("hash").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("hash")
    common = checkpointed(common)
    found = rows(context.broadcast(bit_table(common, BITS_EACH))).join(common, "hash").groupBy("key").agg(F.count(F.lit(1)).alias("found"))
    sizes = known.groupBy("key").agg(F.sum("size").alias("sizes"))
    return found.join(sizes, "key").where(100 * F.col("found") >= (FIRST_LOOK + PERCENT - 100) * F.col("sizes")).select("key")


def ordered_sets(sets: DataFrame) -> DataFrame:
    """Of ``sets`` (key, size, shingles): the shingles that other sets have too, and the first ones that decide.

    The global order is by frequency; shingles that no other row has come first and are only counted.
    """
    rows = sets.select("key", "size", F.explode("shingles").alias("shingle"))
    times = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    shared = rows.join(times, "shingle").groupBy("key", "size").agg(F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("shared"))
    lone = F.col("size") - F.size("shared")
    deciding = F.col("size") - F.ceil(PERCENT * F.col("size") / 100) + 1 - lone
    ordered = shared.withColumn("lone", lone).withColumn("deciding", deciding.cast("int")).where("deciding > 0")
    return ordered.select("key", "size", "lone", F.col("shared.shingle").alias("shingles"), F.expr("slice(shared.shingle, 1, deciding)").alias("deciding"))


def neighbourhoods(ordered: DataFrame) -> DataFrame:
    """(key, area, centre): sets connected by shared deciding shingles; the centre has the fewest lone ones."""
    rows = ordered.select("key", "lone", F.explode("deciding").alias("shingle"))
    middle = rows.groupBy("shingle").agg(F.min(F.struct("lone", "key"))["key"].alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = rows.join(middle, "shingle").select("a", F.col("key").alias("b")).where("a <> b").distinct()
    areas = checkpointed(components(links).select(F.col("node").alias("key"), F.col("component").alias("area")))
    members = areas.join(ordered.select("key", "lone", F.size("shingles").alias("n")), "key")
    whole = members.groupBy("area").agg(F.min(F.struct("lone", "key"))["key"].alias("centre"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return areas.join(whole, "area")


class Trie:
    """Sets of ascending numbers as paths: a node is a stretch of numbers that all sets below it have in common.

    ``sets`` are all different and in lexicographic order. A node holds the depths where its stretch begins and ends, the first
    set below it, and of all sets below it the greatest length and the smallest ``size``.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.lengths = np.array([len(x) for x in sets], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.numbers = np.concatenate(sets)
        end, first, parent, longest, smallest = [], [], [], [], []
        path: list[int] = []

        def add(depth: int, i: int) -> None:
            path.append(len(end))
            for values, value in ((end, depth), (first, i), (parent, -1), (longest, 0), (smallest, np.iinfo(np.int64).max)):
                values.append(value)

        def close(depth: int) -> None:
            """Leave all nodes that end below ``depth``; the last one's parent ends there."""
            while path and end[path[-1]] > depth:
                node = path.pop()
                if depth and (not path or end[path[-1]] < depth):
                    add(depth, first[node])
                if path:
                    above = parent[node] = path[-1]
                    longest[above] = max(longest[above], longest[node])
                    smallest[above] = min(smallest[above], smallest[node])

        for i, own in enumerate(sets):
            close(_common(sets[i - 1], own) if i else 0)
            add(len(own), i)
            longest[-1], smallest[-1] = len(own), int(sizes[i])
        close(0)
        self.end, self.first, self.parent, self.longest, self.smallest = (np.array(x, dtype=np.int64) for x in (end, first, parent, longest, smallest))
        self.begin = np.where(self.parent < 0, 0, self.end[self.parent])
        self.children = np.argsort(self.parent, kind="stable")
        self.limits = np.searchsorted(self.parent[self.children], np.arange(-1, len(end) + 1))

    def overlaps(self, own: np.ndarray, size: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets that may be similar to ``own``, and how many numbers they share with it. ``marks`` is all False."""
        marks[own] = True
        found = []
        nodes, shared = self.children[: self.limits[1]], 0
        while len(nodes):
            n = self.end[nodes] - self.begin[nodes]
            begins = np.cumsum(n) - n
            at = np.repeat(self.starts[self.first[nodes]] + self.begin[nodes] - begins, n) + np.arange(n.sum())
            shared = shared + np.add.reduceat(marks[self.numbers[at]].astype(np.int64), begins)
            done = self.lengths[self.first[nodes]] == self.end[nodes]
            found.append((self.first[nodes[done]], shared[done]))
            left = len(own) - np.searchsorted(own, self.numbers[at[begins + n - 1]], side="right")
            most = shared + np.minimum(left, self.longest[nodes] - self.end[nodes])
            going = (100 + PERCENT) * most >= PERCENT * (size + self.smallest[nodes])
            nodes, shared = nodes[going], shared[going]
            n = self.limits[nodes + 2] - self.limits[nodes + 1]
            at = np.repeat(self.limits[nodes + 1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            nodes, shared = self.children[at], np.repeat(shared, n)
        marks[own] = False
        return tuple(np.concatenate(x) for x in zip(*found))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers both have in common at the beginning."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def joining_links(sets: list[np.ndarray], sizes: np.ndarray, lone: np.ndarray, groups: np.ndarray, asks: np.ndarray, answers: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all ``groups`` which any link between a set that ``asks`` and one that ``answers`` would join."""
    _, names, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(times), dtype=np.int64)
    place[np.argsort(-times, kind="stable")] = np.arange(len(times))
    bounds = np.cumsum([0, *map(len, sets)])
    paths = [np.sort(place[names[a:b]]) for a, b in zip(bounds, bounds[1:])]
    order = np.array(sorted(np.flatnonzero(answers), key=lambda i: paths[i].astype(">u4").tobytes()), dtype=np.int64)
    # Sets that differ in their lone shingles only have the same path.
    first = np.flatnonzero([n == 0 or not np.array_equal(paths[i], paths[order[n - 1]]) for n, i in enumerate(order)])
    n_equal = np.diff(np.append(first, len(order)))
    trie = Trie([paths[i] for i in order[first]], np.minimum.reduceat(sizes[order], first))
    marks, groups, links = np.zeros(len(times), dtype=bool), groups.copy(), []
    # Originals have few shingles of their own, unlike edited copies; asked first, they settle the most.
    for i in sorted(np.flatnonzero(asks), key=lambda i: lone[i]):
        if (groups[order] == groups[i]).all():
            continue
        path, shared = trie.overlaps(paths[i], sizes[i], marks)
        n = n_equal[path]
        other = order[np.repeat(first[path] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        shared = np.repeat(shared, n)
        alike = other[(100 * shared >= PERCENT * (sizes[i] + sizes[other] - shared)) & (groups[other] != groups[i])]
        joined, sample = np.unique(groups[alike], return_index=True)
        links += [(i, j) for j in alike[sample]]
        groups[np.isin(groups, joined)] = groups[i]
    return links


def _joined(block: pa.Table) -> pa.Table:
    shingles = block["shingles"].combine_chunks()
    bounds, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
    sets = [values[a:b] for a, b in zip(bounds, bounds[1:])]
    size, lone, group = (block[x].to_numpy() for x in ("size", "lone", "group"))
    asks, answers = (block[x].to_numpy().astype(bool) for x in ("asks", "answers"))
    found = joining_links(sets, size, lone, group, asks, answers) if asks.any() and answers.any() else []
    keys = block["key"].to_numpy()
    links = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})


def linked_sets(ordered: DataFrame) -> DataFrame:
    """Links (a, b) between sets of ``ordered`` that connect all that any link would connect.

    A neighbourhood is one task's work unless it is very large. Then its centre is compared with every block,
    and sets that are still apart from the centre's group with all others, block by block.
    """
    areas = checkpointed(neighbourhoods(ordered))
    members = ordered.select("key", "size", "lone", "shingles").join(areas, "key")
    own = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    work = lambda rows: rows.groupBy("area", "row", "column").applyInArrow(_joined, "a long, b long")
    fields = ["area", "row", "column", "key", "size", "lone", "shingles", "group", "asks", "answers"]
    yes, no = F.lit(True), F.lit(False)
    dealt = members.withColumn("column", F.explode(F.when(F.col("key") == F.col("centre"), every("blocks")).otherwise(F.array(own))))
    dealt = dealt.withColumns({"row": F.lit(0), "group": F.col("key"), "asks": yes, "answers": yes})
    links = checkpointed(work(dealt.select(*fields)))
    large = areas.where("blocks > 1")
    if not large.head(1):
        return links
    groups = components(links).select(F.col("node").alias("key"), F.col("component").alias("group"))
    large = large.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    middle = large.where("key = centre").select("area", F.col("group").alias("middle"))
    large = checkpointed(large.join(middle, "area").select("key", "area", "blocks", "group", (F.col("group") != F.col("middle")).alias("apart")))
    members = ordered.select("key", "size", "lone", "shingles").join(large, "key")
    rows = members.where("apart").groupBy("area").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("rows"))
    members = members.join(rows, "area")
    row = F.pmod(F.xxhash64("key", F.lit("row")), "rows").cast("int")
    asking = members.where("apart").withColumns({"row": row, "column": F.explode(every("blocks")), "asks": yes, "answers": no})
    answering = members.withColumns({"row": F.explode(every("rows")), "column": own, "asks": no, "answers": yes})
    return links.union(work(asking.select(*fields).union(answering.select(*fields))))


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, and ``component_id``, the smallest id that links lead to.

    Texts that are null or have no words have no shingles and are linked with nothing. Equal sets are linked,
    repeated rows and repeated ids included. A null id is no one's component unless all ids of it are null.
    Other columns take no part.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    known = source.mapInArrow(_first_looks(), f"id {id_type}, key long, size int, shingles array<long>").select("id", "key", "size")
    known = checkpointed(known)
    likely = likely_sets(source, known)
    # One document for each set; a few others that the table lets through do no harm.
    chosen = known.join(likely, "key", "left_semi").groupBy("key").agg(F.min("id").alias("id"))
    chosen = bit_table(checkpointed(chosen.select(F.xxhash64("id").alias("hash"))), 4 * BITS_EACH)
    table = docs.sparkSession.sparkContext.broadcast(chosen)
    sets = source.select(F.xxhash64("id"), "text").mapInArrow(_whole_sets(table), "key long, size int, shingles array<long>")
    ordered = checkpointed(ordered_sets(sets.where("size > 0")))
    groups = components(linked_sets(ordered)).select(F.col("node").alias("key"), F.col("component").alias("group"))
    named = known.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("least")).join(groups, "key", "left")
    named = named.withColumn("group", F.coalesce("group", "key"))
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    named = named.join(least, "group").select("key", "component_id")
    found = known.select("id", "key", "size").join(named, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))
