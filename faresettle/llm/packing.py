"""Pack documents into fixed-length training sequences, in order, with little padding.

Each task packs the documents of its partition one after another. Where to cut the stream of
tokens is a shortest path over the ends of documents and sentences: a cut costs the padding of
the sequence that it ends, plus a penalty if it parts a sentence or a document. A sequence may hold
``LENGTH`` tokens, so each cut looks back over a sliding window, whose cheapest start a monotone
queue keeps at hand.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.byte_bpe import read_ranks
from faresettle.llm.pretokens import SPLIT_PATTERN, spread
from faresettle.llm.words import chunks

LENGTH = 2048
#: Costs in tokens of padding: starting a sequence, and cutting at a sentence's end or inside a sentence.
SEQUENCE_COST, SENTENCE_CUT, HARD_CUT = 32.0, 8.0, 48.0
#: Longest stretch without a place to cut.
STRIDE = 64
#: Tokens that are packed at once; the last, unfinished sequence moves on to the next ones.
WINDOW_TOKENS = 1 << 17
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, costs: np.ndarray, closed: bool, length: int = LENGTH, shortest: int = 1) -> list[int]:
    """Cheapest ends of sequences over a stream of tokens.

    ``places`` are the positions where a cut is allowed, from 0 to the stream's end, at most ``length``
    apart; ``costs`` are their penalties. Sequences are padded to ``length`` unless their own length is
    a power of two from ``shortest`` on. If not ``closed``, the stream goes on: the last cut leaves less than a sequence over.
    """
    exact: dict[int, list[int]] = {}
    size = shortest
    while size < length:
        found = np.minimum(np.searchsorted(places, places - size), len(places) - 1)
        for j in np.flatnonzero((places[found] == places - size)).tolist():
            exact.setdefault(j, []).append(int(found[j]))
        size *= 2
    at, penalty = places.tolist(), costs.tolist()
    best, back = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, source = queue[0]
        value += length - here
        if j in exact:
            for i in exact[j]:
                if best[i] < value:
                    value, source = best[i], i
        value += penalty[j] + SEQUENCE_COST
        best[j], back[j] = value, source
        start = value + here
        while queue and queue[-1][0] >= start:
            queue.pop()
        queue.append((start, j))
    j = len(at) - 1
    if not closed:
        j = min((i for i in range(len(at)) if at[i] > at[-1] - length), key=lambda i: best[i] + at[i])
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


class Packer:
    """Packs the documents of one task; ids are unique through the task's number."""

    def __init__(self, task: int):
        self.sequence = task << 40
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(0, dtype=np.int64)  # of documents, in self.ids
        self.done = 0  # tokens of the first document that earlier sequences hold
        self.soft = np.zeros(0, dtype=bool)  # tokens that end a sentence

    def add(self, ids: np.ndarray, ends: np.ndarray, soft: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.soft = np.concatenate([self.soft, soft])

    def pack(self, closed: bool) -> tuple[int, np.ndarray, list[np.ndarray]]:
        """Number of documents finished, the document of each finished piece, and the columns of ``PIECES``."""
        total = len(self.ids)
        costs = np.full(total + 1, -1.0)
        costs[np.flatnonzero(self.soft) + 1] = SENTENCE_CUT
        costs[self.ends] = 0.0
        costs[0] = 0.0
        known = np.flatnonzero(costs >= 0)
        gaps = np.diff(np.append(known, total))
        wide = np.flatnonzero(gaps > STRIDE)
        if len(wide):
            extra = (gaps[wide] - 1) // STRIDE
            costs[np.repeat(known[wide], extra) + STRIDE * (1 + spread(extra, np.zeros(len(wide), dtype=np.int64)))] = HARD_CUT
        costs[total] = max(costs[total], 0.0)
        places = np.flatnonzero(costs >= 0)
        cuts = np.array([0, *choose_cuts(places, costs[places], closed, shortest=1 if closed else LENGTH // 8)])

        stop = int(cuts[-1])
        bounds = np.union1d(cuts, self.ends[self.ends <= stop])
        starts, lengths = bounds[:-1], np.diff(bounds)
        owner = np.searchsorted(self.ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        begins = np.concatenate([[-self.done], self.ends])
        data = memoryview(self.ids.astype("<u4").tobytes())
        crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), bounds[1:].tolist())]
        pieces = [
            starts - begins[owner], lengths, np.array(crc, dtype=np.int64), begins[owner + 1] - begins[owner],
            sequence + self.sequence, starts - cuts[sequence],
        ]
        self.sequence += len(cuts) - 1
        finished = int(np.searchsorted(self.ends, stop, side="right"))
        self.done = int(stop - begins[finished]) if finished < len(self.ends) else 0
        self.ids, self.soft = self.ids[stop:], self.soft[stop:]
        self.ends = self.ends[finished:] - stop
        return finished, owner, pieces


def _packed(ranks, end_id: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        encoding = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        ends_sentence = np.zeros(max(*ranks.value.values(), end_id) + 1, dtype=bool)
        ends_sentence[[i for token, i in ranks.value.items() if token[-1:] in b".!?\n"]] = True
        packer = Packer(TaskContext.get().partitionId())
        names: list[pa.Array] = []

        def emit(closed: bool) -> pa.RecordBatch:
            finished, owner, pieces = packer.pack(closed)
            held = pa.concat_arrays(names)
            names[:] = [held.slice(finished)]
            return pa.RecordBatch.from_arrays([held.take(pa.array(owner)), *[pa.array(x, pa.int64()) for x in pieces]], schema=schema)

        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                raw, cuts = data.tobytes(), bounds.tolist()
                texts = [encoding.encode_to_numpy(raw[x:y].decode("utf-8")) for x, y in zip(cuts, cuts[1:])]
                ends = np.cumsum([len(ids) + 1 for ids in texts])
                ids = np.full(int(ends[-1]), end_id, dtype=np.int32)
                ids[np.delete(np.arange(len(ids)), ends - 1)] = np.concatenate(texts)
                names.append(batch.column(0).slice(row, end - row))
                packer.add(ids, ends, ends_sentence[ids])
                if len(packer.ids) >= WINDOW_TOKENS:
                    yield emit(False)
        if len(packer.ids):
            yield emit(True)

    return run


def pack_documents(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1
) -> DataFrame:
    """One row per piece of a document: where it begins there and where it lies in which sequence.

    ``ranks_file`` holds a byte-level vocabulary. A document is the ids of its whole text and then ``end_id``; null and empty texts are that id alone.
    Each id lies in exactly one piece, and the pieces of a sequence follow each other from offset 0.
    Only documents of one partition share a sequence. Repeated rows and null ids are packed like any
    other; other columns take no part; an empty table gives no pieces.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("id", to_arrow_type(source.schema["id"].dataType)), *[(n, pa.int64()) for n in names]])
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_packed(ranks, end_id, schema), f"id {id_type}, {PIECES}").withColumnRenamed("id", id_col)
