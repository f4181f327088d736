"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens of a text stand in the vocabulary as they are: a minimal perfect hash resolves
them, all of a chunk at once, with one fingerprint comparison each. The others are merged once
each: a heap holds the mergeable pairs of a linked list of bytes, lowest rank first. A bounded
memo keeps the merged ones, so that a frequent pre-token is merged once a worker.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.pretokens import Memo, point_hashes, split, spread
from faresettle.llm.words import chunks, mix


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: lines of a token in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class PerfectHash:
    """Minimal perfect hash from 64-bit keys to ids: n keys fill n slots.

    Keys fall into small buckets. Each bucket, the largest first, has the first seed that sends its
    keys to free slots. ``keys`` holds the key of each slot, so a foreign key is told apart.
    """

    seeds: np.ndarray
    keys: np.ndarray
    ids: np.ndarray

    @staticmethod
    def _slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
        return (mix(keys + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, ids: np.ndarray) -> PerfectHash:
        n = len(keys)
        n_buckets = n // 3 + 1
        bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        seeds = np.zeros(n_buckets, dtype=np.uint64)
        slot_of = np.full(n, -1)
        free = np.ones(n, dtype=bool)
        for b in np.argsort(-np.diff(bounds), kind="stable"):
            mine = order[bounds[b] : bounds[b + 1]]
            first = 0
            while len(mine):
                tries = np.arange(first, first + (64 << min(first // 64, 10)), dtype=np.uint64)
                slots = cls._slots(keys[mine][None, :], tries[:, None], n)
                fits = free[slots].all(axis=1)
                if len(mine) > 1:
                    ordered = np.sort(slots, axis=1)
                    fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(np.argmax(fits))
                    seeds[b], slot_of[mine] = tries[k], slots[k]
                    free[slots[k]] = False
                    break
                first += len(tries)
        own_keys, own_ids = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int64)
        own_keys[slot_of], own_ids[slot_of] = keys, ids
        return cls(seeds, own_keys, own_ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The id of each key, -1 for keys that are not held."""
        slots = self._slots(keys, self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)], len(self.keys))
        return np.where(self.keys[slots] == keys, self.ids[slots], -1)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE of one pre-token: merge the adjacent pair of lowest rank, leftmost first, until none is left.

    A heap entry holds rank, place and end of a possible merge in one integer. An entry whose parts
    have changed since is stale: its right part no longer ends where the entry says.
    """
    n = len(word)
    get = ranks.get
    base = n + 1
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    end = after[:]
    heap = [(rank * base + i) * base + i + 2 for i in range(n - 1) if (rank := get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        rest, stop = divmod(heapq.heappop(heap), base)
        i = rest % base
        j = after[i]
        if j >= n or not end[i] or end[j] != stop:
            continue
        end[i], end[j] = stop, 0
        after[i] = k = after[j]
        before[k] = i
        if k < n and (rank := get(word[i : end[k]])) is not None:
            heapq.heappush(heap, (rank * base + i) * base + end[k])
        h = before[i]
        if h >= 0 and (rank := get(word[h:stop])) is not None:
            heapq.heappush(heap, (rank * base + h) * base + stop)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = after[i]
    return ids


@dataclass
class ByteBpe:
    """Encoder and decoder for one vocabulary; small enough to travel to every task."""

    ranks: dict[bytes, int]
    whole: PerfectHash
    own_memo: Memo | None = None

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        ranks = read_ranks(path)
        words, ids = [], []
        for token, rank in ranks.items():
            try:
                words.append(token.decode("utf-8"))
                ids.append(rank)
            except UnicodeDecodeError:
                continue  # part of a character: never a whole pre-token
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(w) for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        return cls(ranks, PerfectHash.build(point_hashes(points, starts, ends), np.array(ids)))

    def memo(self) -> Memo:
        """The merged pre-tokens of this process; tasks that one worker runs in turn share them."""
        if self.own_memo is None:
            self.own_memo = Memo(lambda words: [merge_bytes(w.encode("utf-8"), self.ranks) for w in words])
        return self.own_memo

    def encode(self, data: np.ndarray, bounds: np.ndarray, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk's texts, one after another, and where each text's ids begin."""
        tokens = split(data, bounds)
        known = self.whole.find(tokens.hashes)
        missed = np.flatnonzero(known < 0)
        counts = np.ones(len(known), dtype=np.int64)
        if len(missed):
            counts[missed], where, merged = memo.find(tokens, missed)
        total = np.zeros(len(known) + 1, dtype=np.int64)
        np.cumsum(counts, out=total[1:])
        ids = np.repeat(known, counts)
        if len(missed):
            ids[spread(counts[missed], total[missed])] = merged[spread(counts[missed], where)]
        return ids, total[tokens.first]

    def decoder(self) -> Callable[[np.ndarray], bytes]:
        """A function from ids to the bytes that they stand for."""
        by_id = sorted(self.ranks.items(), key=lambda item: item[1])
        size = np.zeros(by_id[-1][1] + 1, dtype=np.int64)
        size[[rank for _, rank in by_id]] = [len(token) for token, _ in by_id]
        data = np.frombuffer(b"".join(token for token, _ in by_id), dtype=np.uint8)
        begins = np.cumsum(size) - size
        return lambda ids: data[spread(size[ids], begins[ids])].tobytes()


def _digests(bpe) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = bpe.value
        memo, decode = model.memo(), model.decoder()
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                ids, first = model.encode(data, bounds, memo)
                each = [ids[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array([len(x) for x in each], pa.int64()),
                        pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                        pa.array([hashlib.sha256(decode(x)).hexdigest() for x in each], pa.string()),
                    ],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def _encoded(bpe) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = bpe.value
        memo = model.memo()
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                ids, first = model.encode(data, bounds, memo)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], ["id", "ids"])

    return run


def _decoded(bpe) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = bpe.value.decoder()
        for batch in batches:
            texts = [decode(np.array(x, dtype=np.int64)) if x else b"" for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "data"])

    return run


def _with_text(docs: DataFrame, id_col: str, col: str, as_type: str) -> tuple[DataFrame, str]:
    source = docs.select(F.col(id_col).alias("id"), F.col(col).cast(as_type).alias("value"))
    return source, source.schema["id"].dataType.simpleString()


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``ids``, the token ids of its whole text (none if null or empty)."""
    source, id_type = _with_text(docs, id_col, text_col, "string")
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe.from_file(ranks_file))
    return source.mapInArrow(_encoded(bpe), f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per input row: its id and ``data``, the bytes that its token ids stand for."""
    source, id_type = _with_text(encoded, id_col, ids_col, "array<int>")
    bpe = encoded.sparkSession.sparkContext.broadcast(ByteBpe.from_file(ranks_file))
    return source.mapInArrow(_decoded(bpe), f"id {id_type}, data binary").withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: number of tokens and SHA-256 of the ids and of the bytes decoded from them.

    Ids count as little-endian unsigned 32-bit integers. Encoding and decoding happen in one pass, so
    a corpus can be checked against its source without storing its ids. Null texts are empty texts;
    repeated rows and null ids are kept as they come; other columns take no part.
    """
    source, id_type = _with_text(docs, id_col, text_col, "string")
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe.from_file(ranks_file))
    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(_digests(bpe), schema).withColumnRenamed("id", id_col)
