"""Sums of numpy arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame


def tree_sum(parts: DataFrame, dtype: str) -> np.ndarray | None:
    """Sum of the arrays in the one binary column of ``parts``; None if there are no rows.

    Partial sums meet in a tree of tasks, so neither a task nor the driver ever gets them all.
    """
    sums = parts.rdd.mapPartitions(lambda rows: [_added(np.frombuffer(r[0], dtype=dtype) for r in rows)])
    return sums.treeReduce(lambda a, b: _added(x for x in (a, b) if x is not None)) if sums.getNumPartitions() else None


def _added(arrays: Iterable[np.ndarray]) -> np.ndarray | None:
    total = None
    for array in arrays:
        total = array if total is None else total + array
    return total
