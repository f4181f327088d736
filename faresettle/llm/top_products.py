"""Exact top-k search by inner product over vectors grouped by length.

Vectors of similar length form a bucket, large buckets are split into chunks, and every block of
queries meets every chunk in a task of its own. The longest vectors come first and give each query
a score to beat. For a later chunk that score, divided by both lengths, is a cosine threshold:

- above 1 no vector of the chunk can reach it, and the chunk is skipped;
- a high one leaves a narrow range for the query's largest coordinate, and only vectors within that
  range are multiplied;
- under a low one, only vectors long enough to reach the score are multiplied.

Products of what is left are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresettle.session import checkpointed

CHUNK_ROWS = 8192
BLOCK_QUERIES = 2048
#: Buckets for each doubling of length.
STEPS = 8
#: From this cosine on, coordinate pruning beats a matrix product.
COORDINATE_COSINE = 0.9
#: Queries multiplied at once.
SLICE = 256
SCALE = 256


def _matrix(values: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Rows of integer vectors as float64; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, dtype="<i8") for v in values.to_pylist()]
    out = np.zeros((len(ids), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def search_chunk(queries, query_ids, to_beat, vectors, vector_ids, k):
    """(query id, vector id, score) of the best k vectors for each query, as far as they reach ``to_beat``.

    Ties go to the smaller vector id; a vector is not compared with the query of its own id.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.lexsort((vector_ids, -lengths))
    vectors, vector_ids, lengths = vectors[order], vector_ids[order], lengths[order]
    own = np.sqrt((queries**2).sum(axis=1))
    slack = 1e-9
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(to_beat > 0, to_beat / (own * lengths[0]), -1.0)
    exact = own.max() * lengths[0] < 2.0**53
    if own.max() * lengths[0] >= 2.0**63:
        raise OverflowError("a product of two of the longest vectors may not fit a long")
    if not exact:
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
    found = []

    def keep(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        same = query_ids[rows][:, None] == ids[None, :]
        low = np.iinfo(np.int64).min if scores.dtype.kind == "i" else -np.inf
        scores = np.where(same, low, scores)
        size = scores.shape[1]
        least = np.partition(scores, size - k, axis=1)[:, size - k] if size > k else np.full(len(rows), low)
        least = np.maximum(least, np.maximum(to_beat[rows], np.nextafter(-(2.0**63), 0)).astype(scores.dtype))
        at, col = np.nonzero((scores >= least[:, None]) & ~same)
        best = np.lexsort((ids[col], -scores[at, col], at))
        at, col = at[best], col[best]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        at, col = at[place < k], col[place < k]
        found.append((query_ids[rows[at]], ids[col], scores[at, col].astype(np.int64)))

    narrow = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + slack))
    if len(narrow):
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.abs(queries[narrow]).argmax(axis=1)
        for axis in np.unique(focus):
            sorted_at = np.argsort(unit[:, axis], kind="stable")
            column = unit[sorted_at, axis]
            for q in narrow[focus == axis]:
                x, t = queries[q, axis] / own[q], min(cosine[q], 1.0)
                spread = np.sqrt(max(1 - x * x, 0.0) * (1 - t * t)) + 1e-7
                # Within the cone of cosine t around the query, this coordinate stays in [low, high].
                low = x * t - spread if x > -t else -1.0
                high = x * t + spread if x < t else 1.0
                inside = np.sort(sorted_at[np.searchsorted(column, low - 1e-7) : np.searchsorted(column, high + 1e-7, side="right")])
                if len(inside):
                    keep(np.array([q]), queries[q][None, :] @ vectors[inside].T, vector_ids[inside])
    wide = np.flatnonzero(cosine < COORDINATE_COSINE)
    for i in range(0, len(wide), SLICE):
        rows = wide[i : i + SLICE]
        least = np.where(to_beat[rows] > 0, to_beat[rows] / np.maximum(own[rows], 1e-300), 0.0).min() * (1 - slack)
        reach = int(np.searchsorted(-lengths, -least, side="right"))
        if reach:
            keep(rows, queries[rows] @ vectors[:reach].T, vector_ids[:reach])
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3


def _searched(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        empty = [np.zeros(0, dtype=np.int64)] * 3
        if queries.num_rows and vectors.num_rows:
            q, v = queries.combine_chunks(), vectors.combine_chunks()
            query_ids, vector_ids = q["query_id"].to_numpy(), v["id"].to_numpy()
            empty = search_chunk(
                _matrix(q["query"], query_ids), query_ids, q["to_beat"].to_numpy(), _matrix(v["ints"], vector_ids), vector_ids, k
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, empty))))

    return run


def _whole_numbers(batches):
    """Vectors as little-endian 64-bit integers with their length; those that cannot take part are left out."""
    for batch in batches:
        ids, ints, lengths = [], [], []
        for i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if i is None or values is None or None in values:
                continue
            scaled = np.floor(np.array(values, dtype=np.float64) * SCALE)
            length = float(np.sqrt((scaled**2).sum()))
            if np.isfinite(scaled).all():
                if length >= 2.0**62:
                    raise OverflowError(f"vector {i} is too long for any product with it to fit a long")
                ids.append(i)
                ints.append(scaled.astype("<i8").tobytes())
                lengths.append(length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(ints, pa.binary()), pa.array(lengths, pa.float64())], ["id", "ints", "length"]
        )


def top_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``queries`` is a condition on the column ``id``. Components x count as floor(256 * x). Ties go to the
    smaller id, and a query with fewer than k others has as many rows. Rows with a null id take no part,
    nor do vectors that are null or hold null or non-finite components. Lengths whose product would not fit
    a long fail the job. Missing components of shorter vectors are 0. Of rows with the same id, one takes part.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("values"))
    whole = source.mapInArrow(_whole_numbers, "id long, ints binary, length double")
    whole = whole.groupBy("id").agg(F.min(F.struct("ints", "length")).alias("own")).select("id", "own.*")
    bucket = F.floor(F.log2(F.greatest("length", F.lit(1.0))) * STEPS).cast("int")
    whole = checkpointed(whole.withColumn("bucket", bucket))
    # At most a few hundred buckets: a row each tells how many chunks it needs.
    sizes = {r["bucket"]: r["count"] for r in whole.groupBy("bucket").count().collect()}
    parts = {b: -(-n // CHUNK_ROWS) for b, n in sizes.items()}
    first, longest = {}, 0
    for b in sorted(parts, reverse=True):
        first[b], longest = longest, longest + parts[b]
    n_queries = whole.where(queries).count()
    n_blocks = -(-n_queries // BLOCK_QUERIES)
    schema = "query_id long, vec_id long, score long"
    if not n_queries:
        return whole.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    place = F.lit(None).cast("int")
    for b, n in parts.items():
        place = F.when(F.col("bucket") == b, F.lit(first[b]) + F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).otherwise(place)
    chunked = whole.select("id", "ints", place.alias("chunk"))
    asked = whole.where(queries).select(F.col("id").alias("query_id"), F.col("ints").alias("query"), F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n_blocks)).cast("int").alias("of_block"))

    def search(asked: DataFrame, begin: int, end: int) -> DataFrame:
        left = asked.withColumn("of_chunk", F.explode(F.sequence(F.lit(begin), F.lit(end - 1))))
        right = chunked.where(F.col("chunk").between(begin, end - 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        return left.groupBy("of_chunk", "of_block").cogroup(right.groupBy("chunk", "block")).applyInArrow(_searched(k), schema)

    best = checkpointed(search(asked.withColumn("to_beat", F.lit(float("-inf"))), 0, 1))
    if longest > 1:
        reached = best.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("least"))
        reached = reached.where(F.col("n") >= k).select("query_id", "least")
        rest = asked.join(reached, "query_id", "left").withColumn("to_beat", F.coalesce("least", F.lit(float("-inf")))).drop("least")
        best = best.union(search(rest, 1, longest))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
