"""Held-out folds and bounded training samples, chosen by hashes of the row id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = 1_000_000


def fold(id_col: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, id_col: str, n_rows: int, by: str | None = None) -> DataFrame:
    """About ``n_rows`` rows at most (for each value of ``by``), the same ones on every run.

    Counting comes first, so that each row is kept or left by its own hash alone: nothing is sorted
    or gathered. Fewer rows than that are all kept. ``by`` must have few values.
    """
    grain = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(GRAINS))
    if by is None:
        total = rows.count()
        return rows.where(grain < int(GRAINS * min(1.0, n_rows / max(total, 1))))
    shares = {r[0]: min(1.0, n_rows / r[1]) for r in rows.groupBy(by).count().collect()}
    if not shares:
        return rows
    limit = F.lit(0)
    for value, share in shares.items():
        limit = F.when(F.col(by) == value, int(GRAINS * share)).otherwise(limit)
    return rows.where(grain < limit)
