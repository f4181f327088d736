"""Longest-prefix URL rules as a sort-merge range join, in DataFrame operations only.

A rule such as ``example.com/en/`` fits the host, all of its subdomains, and every path that
starts with the rule's path. Written with its labels reversed (``com.example /en/``) a rule is a
prefix of every key it fits, so it covers an interval of the sorted keys, and intervals are
nested or apart. One sorted sweep therefore suffices: it keeps a stack of open rules, and the
rule on top is the longest that fits.

A URL's key at depth d is its last d host labels with its path; rules of d labels can only fit
there, so each depth up to the longest rule's is swept once over rows that stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sweeps per shuffle partition; a few each even out how hashing deals them to tasks.
SWEEPS_PER_PARTITION = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def _key(labels: Column, depth: Column, path: Column) -> Column:
    """Sortable bytes of the first ``depth`` reversed labels and the path; null if there are fewer labels."""
    return F.when(F.size(labels) >= depth, F.concat_ws(" ", F.array_join(F.slice(labels, 1, depth), "."), path).cast("binary"))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_spans(rules: DataFrame) -> DataFrame:
    """Where the longest fitting rule changes along the sorted keys: ``at``, ``rule``, ``verdict``.

    A rule opens at its own key and closes after the last key that it is a prefix of. The depth of
    the stack is a running sum over these events, and the rule on top at some depth is the last one
    opened at that depth. Rules are a table that people keep, far smaller than what they judge.
    """
    labels = _reversed_labels(F.col("host"))
    opened = (
        rules.groupBy("host", "path")
        .agg(F.when(F.bool_or(F.col("verdict") == "block"), "block").otherwise("allow").alias("verdict"))
        .select(
            _key(labels, F.size(labels), F.col("path")).alias("at"),
            F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("top"),
            F.lit(1).alias("step"),
        )
    )
    closed = opened.select(F.concat("at", F.lit(b"\xff")).alias("at"), F.lit(None).cast(opened.schema["top"].dataType).alias("top"), F.lit(-1).alias("step"))
    # Intervals of different first labels never meet, so each first label has a stack of its own.
    root = F.substring_index(F.substring_index(F.decode(F.col("at"), "ISO-8859-1"), " ", 1), ".", 1)
    events = opened.union(closed).withColumn("root", root)
    stack = events.withColumn("height", F.sum("step").over(Window.partitionBy("root").orderBy("at")))
    top = F.last("top", ignorenulls=True).over(Window.partitionBy("root", "height").orderBy("at"))
    return stack.select("at", F.when(F.col("height") > 0, top).alias("top"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    Where no rule fits, ``rule`` is null and the verdict is ``default``; null URLs and those without
    ``://`` have an empty host and path and fit no rule. If a rule is given twice with different
    verdicts, it blocks. Of fitting rules with different hosts the longest text wins, then the longer
    host. Repeated rows and null ids are kept; other columns of ``pages`` take no part.
    """
    spark = pages.sparkSession
    rules = rules.select("host", "path", "verdict")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    host, path = split_url(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    if not deepest:
        return urls.select(F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    sweeps = SWEEPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    depths = range(1, deepest + 1)
    labels = _reversed_labels(F.col("host"))
    spans = rule_spans(rules)
    no_top = F.lit(None).cast(spans.schema["top"].dataType)
    # Rows go to sweeps at random, so a host with a third of all rows fills no sweep; each sweep has all spans.
    rows = urls.select(
        F.pmod(F.xxhash64("id", "host", "path"), F.lit(sweeps)).alias("sweep"), F.lit(True).alias("is_url"),
        "id", "host", "path", no_top.alias("top"), *[_key(labels, F.lit(d), F.col("path")).alias(f"key{d}") for d in depths],
    )
    marks = spans.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"), F.lit(False).alias("is_url"),
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"), F.lit("").alias("host"), F.lit("").alias("path"), "top",
        *[F.col("at").alias(f"key{d}") for d in depths],
    )
    swept = rows.union(marks)
    found = []
    for d in depths:
        sweep = Window.partitionBy("sweep").orderBy(f"key{d}", "is_url").rowsBetween(Window.unboundedPreceding, 0)
        last = F.last(F.when(~F.col("is_url"), F.struct("top")), ignorenulls=True).over(sweep)
        swept = swept.withColumn(f"top{d}", last["top"])
        found.append(F.col(f"top{d}"))
    longest = reduce(lambda a, b: F.when(b.isNotNull() & (a.isNull() | (F.length(b["rule"]) >= F.length(a["rule"]))), b).otherwise(a), found)
    return swept.where("is_url").withColumn("best", longest).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
