"""Phrases of a corpus: runs of words that occur together more often than their parts would suggest.

Tasks take whole texts in shards. A shard's words, as numbers, are indexed by a suffix order that stops
at ``LONGEST`` words, with the Burrows-Wheeler step from each suffix to the next one. A phrase is a range
of that order, and its size is the phrase's count. Extending ranges to the left and to the right lists all
longer phrases. Counts of the shards are then summed.

Most phrases are rare, so shards first count them by hash only: single words and pairs, then longer phrases
whose pairs are all frequent. What reaches ``MIN_COUNT`` over all shards is marked in bit tables, and only marked
phrases are written out as text. Two hashes may share a bit; that costs time but no accuracy, as the phrases
themselves are summed and compared as text. Hashes travel packed by bucket, four bytes and a count for each.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.llm.bit_table import bit_table, marked
from faresettle.llm.words import GRAM_FACTORS, Words, chunks, find_words, mix
from faresettle.session import checkpointed

LONGEST = 4
MIN_COUNT = 30
#: A phrase is dropped if a longer one around it has this share of its count, in per cent.
CONTAINED = 80
TOP = 2000
SCALE = 2_000_000
#: Bytes of text in a shard.
SHARD_BYTES = 1 << 20
#: Bits of the table for each frequent word or pair.
BITS_EACH = 16
#: Hashes are summed in this many groups, by the bits above the lowest 32.
BUCKETS = 1 << 11

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_BLANK = _BREAK.copy()
_BLANK[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class PhraseIndex:
    """Suffix order of a sequence of symbols, as deep as ``depth``; symbol 0 ends a piece of text.

    ``start`` is where the suffix of each row begins, ``following`` the row of the suffix after it.
    """

    def __init__(self, symbols: np.ndarray, depth: int = LONGEST):
        self.symbols = symbols
        rank, known = symbols.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while known < depth:
            after = np.zeros_like(rank)
            after[:-known] = rank[known:]
            key = rank * (int(rank.max(initial=0)) + 1) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
            known *= 2
        self.start = order
        row = np.empty(len(order) + 1, dtype=np.int64)
        row[order] = np.arange(len(order))
        row[-1] = 0
        self.following = row[order + 1]
        self.first = symbols[order]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of single symbols: the number of each row's range, and whether the row counts."""
        return np.cumsum(np.diff(self.first, prepend=-1) != 0), self.first > 0

    def extended(self, ranges: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of phrases one symbol longer than those of ``ranges``.

        A row's phrase is its first symbol put before the phrase of the following row. It counts only if
        both its beginning (the row's own range, extended to the right) and its end (extended to the left) do.
        """
        rest = ranges[self.following]
        new = (np.diff(self.first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0)
        return np.cumsum(new), live & live[self.following]


def sizes(ranges: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first live row of each range that has any, and the number of its live rows."""
    rows = np.flatnonzero(live)
    first = np.flatnonzero(np.diff(ranges[rows], prepend=-1))
    return rows[first], np.diff(np.append(first, len(rows)))


class Shard:
    """Words of some texts, with the hash of each word and of each pair that no piece's end divides."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: np.ndarray):
        self.words: Words = find_words(data, bounds, lower=True, blank=_BLANK)
        self.hashes = mix(self.words.hashes + langs[self.words.text])
        breaks = np.cumsum(_BREAK[data])[self.words.starts] + self.words.text if len(data) else np.zeros(0, dtype=np.int64)
        self.goes_on = np.append(breaks[1:] == breaks[:-1], False)[: len(breaks)]
        following = np.append(self.hashes[1:], np.uint64(0))[: len(breaks)]
        self.pairs = mix(self.hashes * GRAM_FACTORS[0] + following * GRAM_FACTORS[1])

    def grams(self, at: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each place of ``at`` on."""
        return mix(sum(self.hashes[at + j] * GRAM_FACTORS[j] for j in range(length)))

    def phrases(self, pairs: np.ndarray, longer: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 2 on, a place of each phrase and its count.

        All pairs in a phrase are marked in the table ``pairs``, and all longer parts in ``longer`` if it is given.
        """
        goes_on = self.goes_on & marked(pairs, self.pairs)
        kept = np.flatnonzero(goes_on | np.append(False, goes_on[:-1])[: len(goes_on)])
        index, word_at = self.index(kept, goes_on, LONGEST)
        # A pair counts where its first word goes on; longer phrases where all their pairs do.
        ranges, live = index.words()
        for length in range(2, LONGEST + 1):
            ranges, live = index.extended(ranges, live)
            if longer is not None and length > 2:
                rows = np.flatnonzero(live)
                live[rows] = marked(longer, self.grams(word_at[index.start[rows]], length))
            first, count = sizes(ranges, live)
            yield length, word_at[index.start[first]], count

    def index(self, kept: np.ndarray, goes_on: np.ndarray, depth: int) -> tuple[PhraseIndex, np.ndarray]:
        """Index of the words at the places ``kept``, each followed by a 0 unless it ``goes_on``; and their places in it."""
        _, symbols = np.unique(self.hashes[kept], return_inverse=True)
        ends = ~goes_on[kept]
        place = np.arange(len(kept)) + np.cumsum(ends) - ends
        sequence = np.zeros(len(kept) + int(ends.sum()), dtype=np.int64)
        sequence[place] = symbols + 1
        word_at = np.zeros(len(sequence), dtype=np.int64)
        word_at[place] = kept
        return PhraseIndex(sequence, depth), word_at

    def texts(self, at: np.ndarray, length: int) -> pa.Array:
        """The ``length`` words from each place of ``at`` on, in lower case and joined by single spaces."""
        used, number = np.unique(at[:, None] + np.arange(length), return_inverse=True)
        number = number.reshape(-1, length)
        starts, n = self.words.starts[used], (self.words.ends - self.words.starts)[used]
        offsets = np.concatenate([[0], np.cumsum(n)])
        letters = _LOWER[self.words.data[np.repeat(starts - offsets[:-1], n) + np.arange(offsets[-1])]]
        words = pa.LargeStringArray.from_buffers(len(used), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
        parts = [words.take(pa.array(number[:, i])) for i in range(length)]
        return (pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if length > 1 else parts[0]).cast(pa.string())


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Shard, pa.Array]]:
    """Shards of the batches (lang, text), with the language of each text."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
        for row, end, data, bounds in chunks(batch.column(1), SHARD_BYTES):
            yield Shard(data, bounds, names[langs.indices.to_numpy()[row:end]]), batch.column(0).slice(row, end - row)


def _packed(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has any of the hashes: their lowest 32 bits, and their counts."""
    buckets = ((hashes >> np.uint64(32)) % np.uint64(BUCKETS)).astype(np.int16)
    order = np.argsort(buckets, kind="stable")
    own, first = np.unique(buckets[order], return_index=True)
    offsets = pa.py_buffer((np.append(first, len(order)) * 4).astype(np.int32))
    columns = [pa.array(own.astype(np.int32))]
    for values in (hashes, counts):
        values = pa.py_buffer(values[order].astype("<u4"))
        columns.append(pa.Array.from_buffers(pa.binary(), len(own), [None, offsets, values]))
    return pa.RecordBatch.from_arrays(columns, ["bucket", "hashes", "counts"])


def _frequent(rows: pa.Table) -> pa.Table:
    """The hashes of one bucket that reach ``MIN_COUNT``, without the bits above the bucket's."""
    hashes, counts = (np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in rows[name]]) for name in ("hashes", "counts"))
    keys = np.sort(hashes.astype(np.uint64) << np.uint64(32) | counts)
    hashes = keys >> np.uint64(32)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    total = np.add.reduceat(keys & np.uint64(0xFFFFFFFF), first)
    found = hashes[first[total >= MIN_COUNT]].astype(np.int64)
    return pa.table({"hash": found + (rows["bucket"][0].as_py() << 32)})


def frequent_bits(texts: DataFrame, pairs=None) -> np.ndarray:
    """A bit table in which all words and pairs of ``texts`` (lang, text) with ``MIN_COUNT`` occurrences are marked.

    Given that table as a broadcast value ``pairs``, one in which all such longer phrases are marked.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _ in _shards(batches):
            if pairs is None:
                index, word_at = shard.index(np.arange(len(shard.hashes)), shard.goes_on, 2)
                ranges, live = index.words()
                for hashes in (shard.hashes, shard.pairs):
                    first, count = sizes(ranges, live)
                    yield _packed(hashes[word_at[index.start[first]]], count)
                    ranges, live = index.extended(ranges, live)
            else:
                for length, at, count in shard.phrases(pairs.value):
                    if length > 2:
                        yield _packed(shard.grams(at, length), count)

    counts = texts.mapInArrow(counted, "bucket int, hashes binary, counts binary")
    return bit_table(checkpointed(counts.groupBy("bucket").applyInArrow(_frequent, "hash long")), BITS_EACH)


def _phrase_counts(pairs, longer) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(langs: pa.Array, length: int, phrases: pa.Array, count: np.ndarray) -> pa.RecordBatch:
        arrays = [langs, pa.array(np.full(len(count), length), pa.int32()), phrases, pa.array(count, pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "length", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, langs in _shards(batches):
            text = shard.words.text
            yield rows(langs, 0, pa.array([""] * len(langs), pa.string()), shard.words.counts)
            known = np.flatnonzero(marked(pairs.value, shard.hashes))
            _, first, count = np.unique(shard.hashes[known], return_index=True, return_counts=True)
            yield rows(langs.take(pa.array(text[known[first]])), 1, shard.texts(known[first], 1), count)
            for length, at, count in shard.phrases(pairs.value, longer.value):
                yield rows(langs.take(pa.array(text[at])), length, shard.texts(at, length), count)

    return run


def phrase_counts(texts: DataFrame) -> DataFrame:
    """(lang, length, phrase, n) of all phrases of ``texts`` (lang, text) that occur ``MIN_COUNT`` times or more.

    Rows of length 0 hold the number of all words.
    """
    context = texts.sparkSession.sparkContext
    pairs = context.broadcast(frequent_bits(texts))
    longer = context.broadcast(frequent_bits(texts, pairs))
    counts = texts.mapInArrow(_phrase_counts(pairs, longer), "lang string, length int, phrase string, n long")
    summed = counts.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
    return checkpointed(summed.where((F.col("length") == 0) | (F.col("n") >= MIN_COUNT)))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``TOP`` phrases of each language by score, with rank and counts.

    A phrase of two to ``LONGEST`` words is cut in two where its score is lowest: its count ``a`` by the
    summed counts ``l`` and ``r`` of both parts. It is dropped if a phrase around it is nearly as frequent;
    looking one word further is enough, as no phrase is more frequent than what it contains. Null languages
    are ``und``; null and empty texts have no words; repeated rows count each time; other columns take no part.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = phrase_counts(texts)
    known = counts.where("length > 0")
    phrases = known.where("length > 1").withColumnRenamed("n", "a")
    head = lambda words: F.expr(f"substring_index(phrase, ' ', {words})")
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "cut", head("cut").alias("head"), head("cut - length").alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"(CAST({SCALE} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    longer = known.where("length > 2")
    around = longer.select("lang", head("length - 1").alias("phrase"), "n").union(longer.select("lang", head("1 - length"), "n"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    own = lowest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < CONTAINED * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    totals = counts.where("length = 0").select("lang", F.col("n").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
