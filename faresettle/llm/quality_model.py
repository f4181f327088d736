"""Quality classifier: logistic regression over hashed word n-grams, trained by FTRL.

Features are words, pairs of words, and the same for word shapes (runs of letters, capitals,
digits and each other character), all hashed into one table of weights. A word followed by itself
is one feature, whatever the word. A text's score is the sparse dot product of its feature
shares and the weights.

Training follows the regularised leader: each weight keeps the sum of its gradients and of their
squares, so rare features learn fast and useless ones stay at exactly zero. Shards of a bounded
sample are trained apart and their weights averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.sampling import bounded_sample
from faresettle.llm.words import chunks, find_words, mix, segment_hashes, sums_by_text

TABLE = 1 << 18
SAMPLE_ROWS = 20_000
SHARDS = 8
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-3
#: Feature shares are multiplied by this, so that a text's values are of order one.
SCALE = 16.0

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a chunk's texts, four for each word, and the first of each text."""
    words = find_words(data, bounds)
    shape = _SHAPE[data]
    change = np.ones(len(data), dtype=bool)
    change[1:] = shape[1:] != shape[:-1]
    change[words.starts] = True
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(change, out=before[1:])
    shapes = segment_hashes(shape[change] + np.uint64(1), before[words.starts], before[words.ends])
    columns = []
    opens = np.zeros(len(words.hashes), dtype=bool)
    opens[words.first[:-1][words.counts > 0]] = True
    for salt, own in enumerate((words.hashes, shapes)):
        last = np.roll(own, 1)
        last[opens] = 0
        pair = mix(last * np.uint64(3) + own * np.uint64(5) + np.uint64(salt))
        if salt == 0:
            pair[last == own] = 1
        columns += [mix(own + np.uint64(salt)), pair]
    table = np.stack(columns, axis=1) if len(words.hashes) else np.zeros((0, 4), dtype=np.uint64)
    return (table % np.uint64(TABLE - 1)).astype(np.int32).ravel(), words.first * 4


def logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights from (feature numbers, their values, label) rows; the last weight is the bias."""
    gradients, squares = np.zeros(TABLE), np.zeros(TABLE)
    weights = np.zeros(TABLE)
    for _ in range(EPOCHS):
        for at, values, label in examples:
            error = logistic(weights[at] @ values) - label
            gradient = error * values
            more = squares[at] + gradient * gradient
            gradients[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / ALPHA * weights[at]
            squares[at] = more
            kept = np.abs(gradients[at]) > L1
            weights[at] = np.where(
                kept, -(gradients[at] - np.sign(gradients[at]) * L1) / ((BETA + np.sqrt(more)) / ALPHA + L2), 0.0
            )
    return weights


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels, order = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        for row, end, data, bounds in chunks(batch.column(0)):
            numbers, first = features(data, bounds)
            for i in range(end - row):
                at, counts = np.unique(numbers[first[i] : first[i + 1]], return_counts=True)
                values = counts * (SCALE / max(int(counts.sum()), 1))
                examples.append((order[row + i], np.append(at, TABLE - 1), np.append(values, 1.0), labels[row + i]))
    if examples:
        examples.sort(key=lambda e: e[0])
        weights = train_ftrl([e[1:] for e in examples]).astype("<f4")
        yield pa.RecordBatch.from_pydict({"n": pa.array([len(examples)], pa.int64()), "weights": pa.array([weights.tobytes()], pa.binary())})


def train(texts: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from ``texts`` (doc_id, text) whose id has a label of 0 or 1 in ``labels``.

    About ``sample_rows`` labelled rows take part at most; a corpus never needs more for a linear
    model of this size. Without labels every weight is 0 and every score 0.5.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    chosen = bounded_sample(known, "doc_id", sample_rows)
    rows = texts.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    shards = (
        rows.select("text", "label", F.xxhash64("doc_id", "text", "label").alias("at"))
        .repartition(SHARDS)
        .mapInArrow(_trained, "n long, weights binary")
        .collect()
    )
    total = sum(r.n for r in shards)
    weights = np.zeros(TABLE, dtype=np.float64)
    for r in shards:
        weights += np.frombuffer(r.weights, dtype="<f4") * (r.n / total)
    return weights.astype(np.float32)


def chunk_scores(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text of a chunk."""
    numbers, first = features(data, bounds)
    dots = sums_by_text(weights[numbers].astype(np.float64), first) * SCALE / np.maximum(np.diff(first), 1)
    return logistic(dots + weights[-1])


def _scored(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                scores = pa.array(chunk_scores(data, bounds, weights))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), scores], ["id", "score"])

    return run


def score_texts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``score`` (probability of label 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts have the score of the bias alone. Repeated rows and null ids are kept; other
    columns take no part.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(weights)
    scored = source.mapInArrow(_scored(model), f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, unchanged, whatever their other columns hold."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[chunk_scores(data, bounds, model.value) for _, _, data, bounds in chunks(texts)]]))

    return docs.where(score(F.col(text_col).cast("string")) >= 0.5)
