"""A table of bits that marks 64-bit hashes, small enough to send to every task.

A hash that was put in is always found; others are found now and then. So a table can spare a shuffle most
rows that have no match, while an exact step behind it decides. It grows with the hashes up to ``MOST_BITS``.
With still more of them, it spares less, and results stay the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64 MB.
MOST_BITS = 1 << 29
SEGMENT_BITS = 1 << 20


def _bits(segment: pa.Table) -> pa.Table:
    marks = np.zeros(SEGMENT_BITS, dtype=np.uint8)
    marks[segment["bit"].to_numpy() % SEGMENT_BITS] = 1
    return pa.table({"segment": segment["segment"][:1], "bits": pa.array([np.packbits(marks).tobytes()], pa.binary())})


def bit_table(hashes: DataFrame, bits_each: int) -> np.ndarray:
    """The table of all ``hashes`` (hash), which are read twice."""
    n_bits = SEGMENT_BITS
    while n_bits < min(MOST_BITS, bits_each * hashes.count()):
        n_bits *= 2
    bits = hashes.select(F.pmod("hash", F.lit(n_bits)).alias("bit")).distinct()
    parts = bits.withColumn("segment", F.floor(F.col("bit") / SEGMENT_BITS)).groupBy("segment").applyInArrow(_bits, "segment long, bits binary")
    table = np.zeros(n_bits // 8, dtype=np.uint8)
    for segment, marks in parts.collect():
        table[segment * SEGMENT_BITS // 8 :][: len(marks)] = np.frombuffer(marks, dtype=np.uint8)
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (64-bit) has its bit in the table."""
    bit = (hashes.view(np.uint64) & np.uint64(len(table) * 8 - 1)).astype(np.int64)
    return (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
