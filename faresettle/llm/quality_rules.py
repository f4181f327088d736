"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for every text. The ledger stores what was measured and one bit per
failed rule. A policy is a named, versioned set of rules: applying one, or asking what each of
its rules costs, is bitwise work on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.words import chunks, find_words, repeats, segment_hashes, sums_by_text

WINDOW = 8
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
#: 1 for bytes that begin a code point and are not blank.
_WORD_CHAR = np.array([int(b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r") for b in range(256)])
_CAPITAL = np.array([int(65 <= b <= 90) for b in range(256)])

#: Rules in bit order; each names a failure and its condition on the measurements.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 20 * m["n_symbols"] > m["word_chars"],
    "repeated_lines": lambda m: (m["n_lines"] >= 4) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "stutter": lambda m: 10 * m["n_stutters"] > 3 * m["n_words"],
}
#: Rules of each policy version. Version 1 holds the two rules that no policy may leave out.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutters")


def measure(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The measurements of each text of a chunk, in the order of ``MEASURES``."""
    words = find_words(data, bounds)
    at, windows = words.grams(WINDOW)
    text = words.text
    again = at[repeats(windows + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + WINDOW, 1)
    repeated = np.cumsum(cover[:-1]) > 0

    cuts = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds)
    starts, ends = cuts[:-1], cuts[1:]
    spoken = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[spoken], ends[spoken]
    ends = ends - (data[ends - 1] == 0x0A)
    lines = segment_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    keys = lines + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, kept = np.unique(keys, return_index=True)
    n_texts = len(bounds) - 1
    n_lines = np.bincount(owner, minlength=n_texts)
    stutters = np.zeros(len(words.hashes), dtype=np.int64)
    stutters[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    return [
        words.counts,
        sums_by_text(_WORD_CHAR[data], bounds),
        sums_by_text(_SYMBOL[data], bounds),
        n_lines - np.bincount(owner[kept], minlength=n_texts),
        sums_by_text(repeated.astype(np.int64), words.first),
        n_lines,
        sums_by_text(_CAPITAL[data], bounds),
        sums_by_text(stutters, words.first),
    ]


def failure_bits(measures: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """A bit for each rule that a text fails."""
    bits = np.zeros(n_texts, dtype=np.int64)
    for i, rule in enumerate(RULES.values()):
        if n_texts:
            bits |= rule(measures).astype(np.int64) << i
    return bits


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in chunks(batch.column(1)):
            measures = dict(zip(MEASURES, measure(data, bounds)))
            columns = [pa.array(x.astype(np.int64)) for x in (*measures.values(), failure_bits(measures, end - row))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns], ["id", *MEASURES, "failed_rules"])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the measurements, and ``failed_rules`` with a bit per rule.

    Null and empty texts measure 0 throughout and fail ``few_words``. Repeated rows and null ids
    are kept as they come; other columns of ``docs`` take no part, whatever their names.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join(f"{m} long" for m in (*MEASURES, "failed_rules"))
    return source.mapInArrow(_measured, schema).withColumnRenamed("id", id_col)


def policy_mask(version: int) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[version])


def passes(version: int):
    """Condition on a ledger row: it fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy costs: rows that fail it, and rows that only it rejects.

    One row per rule, also for an empty ledger (all zero).
    """
    mask = policy_mask(version)
    held = F.col("failed_rules").bitwiseAND(F.lit(mask))
    names = [(i, name) for i, name in enumerate(RULES) if name in POLICIES[version]]
    sums = ledger.agg(
        *[F.coalesce(F.sum(F.expr(f"(failed_rules >> {i}) & 1")), F.lit(0)).alias(f"f{i}") for i, _ in names],
        *[F.count_if(held == 1 << i).alias(f"o{i}") for i, _ in names],
    )
    rows = ", ".join(f"'{name}', f{i}, o{i}" for i, name in names)
    return sums.selectExpr(f"stack({len(names)}, {rows}) as (rule, n_failed, n_only_this_rule)")


def judge_quality(docs: DataFrame, version: int = 2) -> DataFrame:
    """The ledger of ``docs`` with the verdict of a policy: ``base_failed`` and ``kept``."""
    ledger = rule_ledger(docs)
    return ledger.select(
        "doc_id", *MEASURES, "failed_rules", (~passes(1)).alias("base_failed"), (passes(1) & passes(version)).alias("kept")
    )


def keep_passing(docs: DataFrame, version: int = 2, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, unchanged, whatever their other columns hold."""

    @F.arrow_udf("long")
    def failed(texts: pa.Array) -> pa.Array:
        parts = [measure(data, bounds) for _, _, data, bounds in chunks(texts)]
        measures = {name: np.concatenate(x) for name, x in zip(MEASURES, zip(*parts))} if parts else {}
        return pa.array(failure_bits(measures, len(texts)))

    return docs.where(failed(F.col(text_col).cast("string")).bitwiseAND(F.lit(policy_mask(version))) == 0)
