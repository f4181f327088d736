"""Language identification with a small convolutional network over bytes.

Texts are read in windows of ``WINDOW`` bytes. Filters of several widths slide over a window, each
keeps its strongest response, and a softmax turns these into languages; a text's prediction is the
mean over all of its windows. A filter sees one-hot bytes, so its response is a sum of table
rows, one for each byte it covers: numpy needs no image of the input, and training only touches
the rows behind each maximum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.sampling import bounded_sample
from faresettle.llm.words import chunks, sums_by_text

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_ROWS = 1500
EPOCHS = 8
BATCH = 64
RATE = 0.01
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filter tables (one of 256 rows for each byte of each width), output weights, and the languages."""

    tables: list[np.ndarray]
    weights: np.ndarray
    languages: list[str]

    @classmethod
    def fresh(cls, languages: list[str]) -> ByteNetwork:
        random = np.random.default_rng(17)
        tables = [random.normal(0, 0.5 / np.sqrt(w), (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        weights = random.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)
        return cls(tables, weights, languages)

    def pooled(self, windows: np.ndarray, places: list[np.ndarray] | None = None) -> np.ndarray:
        """Strongest response of each filter in each window; ``places`` gets where they are."""
        parts = []
        for width, table in zip(WIDTHS, self.tables):
            span = WINDOW - width + 1
            response = table[0][windows[:, :span]]
            for j in range(1, width):
                response += table[j][windows[:, j : j + span]]
            if places is not None:
                places.append(response.argmax(axis=1))
            parts.append(response.max(axis=1))
        parts.append(np.ones((len(windows), 1), dtype=np.float32))
        return np.concatenate(parts, axis=1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        x = np.tanh(pooled) @ self.weights
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Cross-entropy by Adam over shuffled batches."""
        random = np.random.default_rng(23)
        values = [self.weights, *self.tables]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(windows))
            for begin in range(0, len(order), BATCH):
                rows = order[begin : begin + BATCH]
                places: list[np.ndarray] = []
                pooled = self.pooled(windows[rows], places)
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), targets[rows]] -= 1
                error /= len(rows)
                hidden = np.tanh(pooled)
                slopes = [hidden.T @ error]
                back = (error @ self.weights.T) * (1 - hidden**2)
                for k, width in enumerate(WIDTHS):
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    slope = np.zeros_like(self.tables[k])
                    for j in range(width):
                        seen = windows[rows][np.arange(len(rows))[:, None], places[k] + j]
                        np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), own)
                    slopes.append(slope)
                step += 1
                for value, slope, mean, square in zip(values, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a chunk's texts, the last of each filled up with zeros, and the first of each text."""
    counts = -(-np.diff(bounds) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    begins = np.repeat(bounds[:-1] - first[:-1] * WINDOW, counts) + np.arange(first[-1]) * WINDOW
    room = np.repeat(bounds[1:], counts) - begins
    padded = np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)])
    windows = padded[begins[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW)[None, :] >= room[:, None]] = 0
    return windows, first


def train(texts: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """A network learned from ``texts`` (doc_id, text, lang); rows without language or text are left out.

    About ``sample_rows`` rows of each language take part at most, each with one window from a place
    that its hash picks. There is no network if no row has a language.
    """
    known = texts.where("lang is not null and length(text) > 0").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    rows = bounded_sample(known, "doc_id", sample_rows, by="lang").select(
        "lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("text"), F.xxhash64("doc_id", "text").alias("at")
    ).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["at"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    network = ByteNetwork.fresh(languages)
    cut = [r["text"].encode("utf-8")[:WINDOW].ljust(WINDOW, b"\0") for r in rows]
    windows = np.frombuffer(b"".join(cut), dtype=np.uint8).reshape(-1, WINDOW)
    network.train(windows, np.array([languages.index(r["lang"]) for r in rows]))
    return network


def _predicted(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        names = np.array(network.languages, dtype=object)
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                windows, first = cut_windows(data, bounds)
                shares = [network.probabilities(network.pooled(windows[i : i + BATCH])) for i in range(0, len(windows), BATCH)]
                shares = np.concatenate(shares) if shares else np.zeros((0, len(names)))
                totals = np.stack([sums_by_text(x.astype(np.float64), first) for x in shares.T], axis=1)
                best = totals.argmax(axis=1)
                score = totals[np.arange(len(best)), best] / np.maximum(np.diff(first), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row),
                     pa.array(names[best], pa.string()), pa.array(np.clip(score, 0.0, 1.0))],
                    ["id", "has_letter", "lang_pred", "score"],
                )

    return run


def predict(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``lang_pred`` and ``score``, the mean probability of that language.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text if there is no
    network. Repeated rows and null ids are kept; other columns take no part.
    """
    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if network is None:
        return source.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(network)
    schema = f"id {source.schema['id'].dataType.simpleString()}, has_letter boolean, lang_pred string, score double"
    found = source.mapInArrow(_predicted(model), schema)
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )
