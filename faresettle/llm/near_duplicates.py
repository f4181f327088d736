"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Shingles are runs of five words, weighted by their frequency in the text and, mildly, by their
rarity in the corpus. Improved consistent weighted sampling draws the same shingle from two texts
with a probability equal to their weighted Jaccard similarity. Bands of samples put likely copies
into common buckets, and two texts of a bucket are linked if the weighted Jaccard similarity of the
whole texts is ``SIMILARITY`` or more.

Texts with equal words are settled first, by their hash. Then each text is compared with one other,
the text around it that shares most buckets with others: edited copies are closer to their original
than to each other. At last all texts of a bucket that are still in different groups are compared, in
blocks of bounded size. So every pair of a bucket is either compared or already in one group.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from faresettle.llm.components import components
from faresettle.llm.sums import tree_sum
from faresettle.llm.words import GRAM_FACTORS, chunks, find_words, mix, segment_hashes, text_bytes
from faresettle.session import checkpointed

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Hashed document frequencies; the rarest shingle weighs 1 + ``RARITY``, one that is everywhere 1.
#: A wider range would let the few edits of a copy outweigh what a large group of copies shares.
FREQUENCIES = 1 << 18
RARITY = 0.1
#: Random draws that shingles share, for each sample.
DRAWS = 1 << 14
#: Parts of a bucket that are summed up on their own, so that no task gets a large bucket whole.
PARTS = 256
#: Words of the texts that are compared at once, on either side.
BLOCK_WORDS = 1 << 18
PAIRS = 64


@functools.cache
def _draws() -> tuple[np.ndarray, ...]:
    """For each sample and draw: r and log c (both from gamma(2, 1)), beta from [0, 1), and 1 / r."""
    random = np.random.default_rng(29)
    shape = (BANDS * ROWS, DRAWS)
    r = random.gamma(2, 1, shape).astype(np.float32) + np.float32(1e-3)
    c = random.gamma(2, 1, shape).astype(np.float32) + np.float32(1e-6)
    return r, np.log(c), random.random(shape, dtype=np.float32), 1 / r


@dataclass
class Shingles:
    """Distinct shingles of a chunk's texts, in order of text: owner, hash, count; and two hashes of each whole text."""

    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    keys: tuple[np.ndarray, np.ndarray]
    n_words: np.ndarray


def find_shingles(data: np.ndarray, bounds: np.ndarray) -> Shingles:
    """Shingles of each text; a text of one to four words is a shingle of its own."""
    words = find_words(data, bounds)
    begins, ends = words.first[:-1], words.first[1:]
    keys = (segment_hashes(words.hashes, begins, ends), segment_hashes(mix(words.hashes + np.uint64(1)), begins, ends))
    at, hashes = words.grams(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    text = np.concatenate([words.text[at], short])
    hashes = np.concatenate([hashes, keys[0][short]])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return Shingles(text[first], hashes[first], np.diff(np.append(first, len(text))), keys, words.counts)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCIES + 1, dtype="<i8")
    for batch in batches:
        for row, end, data, bounds in chunks(batch.column(1)):
            total[:-1] += np.bincount((find_shingles(data, bounds).hashes % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
            total[-1] += end - row
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def rarity_weights(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by its hashed document frequency in all of ``docs`` (id, text)."""
    total = tree_sum(docs.mapInArrow(_frequencies, "part binary"), "<i8")
    if total is None:
        return np.ones(FREQUENCIES, dtype=np.float32)
    n = float(total[-1]) + 1
    share = np.log(n / np.minimum(total[:-1] + 1.0, n)) / max(np.log(n), 1e-9)
    return (1 + RARITY * share).astype(np.float32)


def weights_of(shingles: Shingles, rarity: np.ndarray) -> np.ndarray:
    return shingles.counts * rarity[(shingles.hashes % np.uint64(FREQUENCIES)).astype(np.int64)]


def band_hashes(shingles: Shingles, rarity: np.ndarray, n_texts: int) -> np.ndarray:
    """A hash for each text and band; texts without words have zeros."""
    out = np.zeros((n_texts, BANDS), dtype=np.uint64)
    if not len(shingles.text):
        return out
    log_weight = np.log(weights_of(shingles, rarity)).astype(np.float32)
    first = np.flatnonzero(np.diff(shingles.text, prepend=-1))
    owner = shingles.text[first]
    r, log_c, beta, inverse = _draws()
    low = shingles.hashes & np.uint64(0xFFFFFFFF)
    bits = (shingles.hashes >> np.uint64(16)).astype(np.uint32)
    for i in range(BANDS * ROWS):
        at = (bits * np.uint32(2654435761 + 2 * i * 40503) + np.uint32(i * 7919)) >> np.uint32(18)
        own = beta[i].take(at)
        step = np.floor(log_weight * inverse[i].take(at) + own)
        value = log_c[i].take(at) - r[i].take(at) * (step - own + np.float32(1)) + np.float32(256)
        # The bits of positive floats sort like the floats; the shingle and its step name the sample.
        name = (low + step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        drawn = np.minimum.reduceat((value.view(np.uint32).astype(np.uint64) << np.uint64(32)) | name, first)
        out[owner, i // ROWS] += mix(drawn) * GRAM_FACTORS[i % ROWS]
    return out


def _signatures(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = shared.value
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                shingles = find_shingles(data, bounds)
                bands = band_hashes(shingles, rarity, end - row).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        batch.column(2).slice(row, end - row),
                        pa.array(shingles.keys[0].view(np.int64)),
                        pa.array(shingles.keys[1].view(np.int64)),
                        pa.array(shingles.n_words, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.arange(end - row + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
                    ],
                    ["id", "mark", "key", "key2", "n_words", "bands"],
                )

    return run


def weighted_jaccard(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Similarity of each text of ``left`` to the one beside it in ``right``."""
    a, b = (find_shingles(*text_bytes(x)) for x in (left, right))
    text, hashes = np.concatenate([a.text, b.text]), np.concatenate([a.hashes, b.hashes])
    weight = np.concatenate([weights_of(a, rarity), weights_of(b, rarity)]).astype(np.float64)
    order = np.lexsort((hashes, text))
    text, hashes, weight = text[order], hashes[order], weight[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1]))
    common = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), len(left))
    total = np.bincount(text, weight, len(left)) - common
    return common / np.maximum(total, 1e-300)


def _verified(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, PAIRS):
                part = batch.slice(row, PAIRS)
                alike = weighted_jaccard(part.column(2), part.column(3), shared.value) >= SIMILARITY - 1e-9
                yield part.select([0, 1]).filter(pa.array(alike))

    return run


def with_totals(members: DataFrame, **totals: tuple[Callable, Column]) -> DataFrame:
    """``members`` with totals over each one's bucket: by name, a sum or the like and what it is taken of."""
    parts = members.groupBy("band", "bucket", "part").agg(*[total(value).alias(name) for name, (total, value) in totals.items()])
    bucket = Window.partitionBy("band", "bucket")
    whole = parts.select("band", "bucket", "part", *[total(F.col(name)).over(bucket).alias(name) for name, (total, _) in totals.items()])
    return members.join(whole, ["band", "bucket", "part"])


def bucket_members(texts: DataFrame) -> DataFrame:
    """A row for each text of ``texts`` (id, n_words, bands) and each bucket that it shares with others.

    ``size`` is the number of texts in the bucket, ``shared`` the sum of the sizes of all buckets of the text.
    """
    buckets = texts.select(
        "id", "n_words", F.posexplode("bands").alias("band", "bucket"), F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")
    )
    members = with_totals(buckets, size=(F.sum, F.lit(1))).where("size > 1")
    return checkpointed(members.withColumn("shared", F.sum("size").over(Window.partitionBy("id"))))


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b): each text b with the text a of its buckets that shares most with others."""
    centred = with_totals(members, centre=(F.max, F.struct("shared", "id")))
    return centred.where("centre.id <> id").groupBy(F.col("id").alias("b")).agg(F.max("centre")["id"].alias("a")).select("a", "b")


def verified_pairs(pairs: DataFrame, texts: DataFrame, shared) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough; ``texts`` has (id, text).

    A text may be the ``a`` of any number of pairs: it is copied for each part of them.
    """
    texts = texts_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), texts)
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    left = pairs.select("a", "part").distinct().join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    right = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    joined = right.join(left, ["a", "part"]).select("a", "b", "left", "right")
    id_type = pairs.schema["a"].dataType.simpleString()
    return checkpointed(joined.mapInArrow(_verified(shared), f"a {id_type}, b {id_type}"))


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` (id, text) without those that are not among ``ids``, which Spark sends to every task if they are few."""
    return texts.join(checkpointed(ids.distinct()), "id", "left_semi")


def joining_links(shingles: Shingles, weights: np.ndarray, groups: np.ndarray, asks: np.ndarray, answers: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar texts that join all groups which any such link would join.

    Every text that ``asks`` is compared with all that ``answers`` and are not yet in its group.
    """
    groups, links = groups.copy(), []
    _, name, times = np.unique(shingles.hashes, return_inverse=True, return_counts=True)
    places = np.argsort(name, kind="stable")
    begins = np.cumsum(times) - times
    total = np.bincount(shingles.text, weights, len(groups))
    first = np.searchsorted(shingles.text, np.arange(len(groups) + 1))
    # Originals have no shingles of their own, unlike edited copies; asked first, they settle the most.
    common = np.bincount(shingles.text, weights * times[name], len(groups)) / np.maximum(total, 1e-300)
    asking = np.flatnonzero(asks)
    for i in asking[np.argsort(-common[asking], kind="stable")]:
        open_ones = answers & (groups != groups[i])
        if not open_ones.any():
            continue
        own = name[first[i] : first[i + 1]]
        n = times[own]
        at = places[np.repeat(begins[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        both = np.bincount(shingles.text[at], np.minimum(weights[at], np.repeat(weights[first[i] : first[i + 1]], n)), len(groups))
        alike = np.flatnonzero(open_ones & (both >= (SIMILARITY - 1e-9) * (total[i] + total - both)))
        joined, sample = np.unique(groups[alike], return_index=True)
        links += [(i, j) for j in alike[sample]]
        groups[np.isin(groups, joined)] = groups[i]
    return links


def _compared(shared, schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        shingles = find_shingles(*text_bytes(block["text"].combine_chunks()))
        groups = block["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        asks, answers = (block[x].to_numpy() == block[y].to_numpy() for x, y in (("row", "own_row"), ("column", "own_column")))
        links = np.array(joining_links(shingles, weights_of(shingles, shared.value), groups, asks, answers), dtype=np.int64).reshape(-1, 2)
        ids = block["id"].combine_chunks()
        return pa.Table.from_arrays([ids.take(pa.array(x)) for x in links.T], schema=schema)

    return run


def remaining_links(members: DataFrame, compared: DataFrame, groups: DataFrame, texts: DataFrame, shared) -> DataFrame:
    """Links (a, b) that join all ``groups`` (id, component) with similar texts in a common bucket.

    Texts outside the group of their bucket's central text ask all texts of the bucket. Both sides are
    dealt into blocks, and each block of askers meets each block of the bucket in a task of its own.
    """
    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = with_totals(checkpointed(grouped), centre=(F.max, F.struct("shared", "id", "component")))
    # The only pair of a bucket of two may have been compared before.
    grouped = grouped.join(compared.select(F.col("b").alias("id"), "a"), "id", "left")
    asks = (F.col("component") != F.col("centre.component")) & ~((F.col("size") == 2) & F.col("a").eqNullSafe(F.col("centre.id")))
    grouped = checkpointed(grouped.withColumn("asking", F.when(asks, F.col("n_words")).otherwise(0)))
    grouped = with_totals(
        grouped, all_asking=(F.sum, F.col("asking")), all_words=(F.sum, F.col("n_words")), set=(F.bit_xor, F.xxhash64("id"))
    ).where("all_asking > 0")
    # Equal buckets of several bands are compared once.
    grouped = grouped.withColumn("first_band", F.min("band").over(Window.partitionBy("id", "size", "set"))).where("band = first_band")
    blocks = lambda words: F.ceil(F.col(words) / BLOCK_WORDS).cast("int")
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), n).cast("int")
    dealt = grouped.select(
        "id", "component", "band", "bucket", blocks("all_asking").alias("rows"), blocks("all_words").alias("columns"), "asking"
    ).withColumn("own_row", F.when(F.col("asking") > 0, deal(F.col("rows"), "row")).otherwise(-1)).withColumn("own_column", deal(F.col("columns"), "column"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    met = F.transform(every("rows"), lambda r: F.struct(r.alias("row"), F.col("own_column").alias("column")))
    asked = F.transform(every("columns"), lambda c: F.struct(F.col("own_row").alias("row"), c.alias("column")))
    places = F.when(F.col("own_row") >= 0, F.array_union(met, asked)).otherwise(met)
    dealt = checkpointed(dealt.withColumn("place", F.explode(places)).select("id", "component", "band", "bucket", "own_row", "own_column", "place.*"))
    id_type = members.schema["id"].dataType
    schema = to_arrow_schema(StructType([StructField("a", id_type), StructField("b", id_type)]))
    blocks_of_texts = dealt.join(texts_of(dealt.select("id"), texts), "id").groupBy("band", "bucket", "row", "column")
    return checkpointed(blocks_of_texts.applyInArrow(_compared(shared, schema), f"a {id_type.simpleString()}, b {id_type.simpleString()}"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``group_id`` (the smallest id of its group) and ``kept`` (it has that id).

    Groups are the connected components of links between texts of at least ``SIMILARITY``. Texts that
    are null or have no words are like no other. A row without an id has no group and is kept. Repeated
    rows fall into one group under their common id. Other columns take no part.
    """
    group = F.col("group_id")
    found = grouped_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    return found.select(F.col("id").alias(id_col), group, F.coalesce(group == F.col("id"), F.lit(True)).alias("kept"))


def grouped_rows(source: DataFrame) -> DataFrame:
    """``id``, ``mark`` (a hash of the text), ``comparable`` and ``group_id`` of each row of ``source`` (id, text)."""
    id_type = source.schema["id"].dataType.simpleString()
    shared = source.sparkSession.sparkContext.broadcast(rarity_weights(source))
    signed = checkpointed(
        source.select("id", "text", F.xxhash64("text").alias("mark")).mapInArrow(
            _signatures(shared), f"id {id_type}, mark long, key long, key2 long, n_words long, bands array<long>"
        )
    )
    comparable = (F.col("n_words") > 0) & F.col("id").isNotNull()
    texts = signed.where(comparable).groupBy("key", "key2").agg(F.min("id").alias("id"), F.min("n_words").alias("n_words"), F.min("bands").alias("bands"))
    texts = checkpointed(texts)
    members = bucket_members(texts)
    pairs = checkpointed(central_pairs(members))
    links = verified_pairs(pairs, source, shared)
    groups = components(links).withColumnRenamed("node", "id")
    links = links.union(remaining_links(members, pairs, groups, source, shared))
    groups = components(links).select(F.col("node").alias("id"), "component")
    named = texts.join(groups, "id", "left").select("key", "key2", F.coalesce("component", "id").alias("group_id"))
    found = signed.select("id", "mark", "key", "key2", comparable.alias("comparable")).join(named, ["key", "key2"], "left")
    return found.select("id", "mark", "comparable", F.when(F.col("comparable"), F.col("group_id")).otherwise(F.col("id")).alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, and all columns.

    It is the one with the smallest id; of several texts with that id, one stays. Ids may repeat: a text is
    dropped for its own group only, and of rows with equal id and text one stays.
    """
    own = F.struct("id", "mark")
    rows = checkpointed(grouped_rows(docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))).where("comparable"))
    first = rows.groupBy("group_id").agg(F.min(own).alias("first"))
    others = rows.join(first, "group_id").where(own != F.col("first")).select(F.col("id").alias("_id"), F.col("mark").alias("_mark"))
    same = lambda keys: (F.col("doc_id") == keys["_id"]) & (F.xxhash64(F.col("text").cast("string")) == keys["_mark"])
    kept = docs.join(others, same(others), "left_anti")
    repeated = rows.groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).count().where("count > 1").drop("count")
    if not repeated.head(1):
        return kept
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same(repeated), "left_anti").union(once)
