"""Settings, reference values, the paying organisation and the settlement minimum.

``settings`` and ``reference_values`` are small fixed tables. Jobs resolve the few values they
need once, on the driver, and inline them as literals so Catalyst folds them into every
expression. A needed parameter that is missing or ambiguous fails the job before any work.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, dates_between
from faresettle.functions.money import dollars_text_to_cents

class ConfigurationError(ValueError):
    """A required parameter, reference value or organisation is missing or ambiguous."""


def active_parameters(settings: DataFrame) -> DataFrame:
    """One row per (kind, code) with at least one active row; value only when unambiguous."""
    return (
        settings.filter(F.col("active") == "Y")
        .groupBy("kind", "code")
        .agg(F.count(F.lit(1)).alias("active_count"), F.min("value").alias("_v"))
        .select(
            "kind",
            "code",
            F.when(F.col("active_count") == 1, F.col("_v")).alias("value"),
            "active_count",
        )
    )


ACTIVE_PARAMETERS_SQL = """
SELECT kind, code,
       CASE WHEN count(*) = 1 THEN min(value) END AS value,
       count(*) AS active_count
FROM settings
WHERE active = 'Y'
GROUP BY kind, code
"""


def reference_lookup(references: DataFrame) -> DataFrame:
    """One row per reference id; value only when exactly one row carries the id."""
    return references.groupBy("reference_id").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("value")).alias("value"),
        F.count(F.lit(1)).alias("matches"),
    )


REFERENCE_LOOKUP_SQL = """
SELECT reference_id, CASE WHEN count(*) = 1 THEN min(value) END AS value, count(*) AS matches
FROM reference_values
GROUP BY reference_id
"""


def resolve_parameters(settings: DataFrame, kind: str, codes: list[str]) -> dict[str, str]:
    """Values of ``codes`` under ``kind``; fails unless each has exactly one active row."""
    rows = (
        active_parameters(settings.filter((F.col("kind") == kind) & F.col("code").isin(codes)))
        .select("code", "value", "active_count")
        .collect()
    )
    found = {r["code"]: r for r in rows}
    values = {}
    for code in codes:
        row = found.get(code)
        if row is None:
            raise ConfigurationError(f"parameter {kind}/{code} has no active value")
        if row["active_count"] != 1:
            raise ConfigurationError(f"parameter {kind}/{code} has {row['active_count']} active values")
        values[code] = row["value"]
    return values


def resolve_reference(references: DataFrame, reference_id: str) -> str:
    rows = reference_lookup(references.filter(F.col("reference_id") == reference_id)).collect()
    if not rows or rows[0]["matches"] != 1:
        count = rows[0]["matches"] if rows else 0
        raise ConfigurationError(f"reference {reference_id} has {count} values")
    return rows[0]["value"]


def paying_organisation(organisations: DataFrame, settings: DataFrame) -> DataFrame:
    """The organisation named by the active VARIABLE/ORGID setting, title cut to 32; fails unless just one matches."""
    org_id = resolve_parameters(settings, "VARIABLE", ["ORGID"])["ORGID"]
    named = organisations.filter(F.col("org_id") == org_id)
    matches = named.count()
    if matches != 1:
        raise ConfigurationError(f"{matches} organisations match the ORGID setting")
    return named.select(
        "org_id", "bsb", "account_nr", F.substring("account_title", 1, 32).alias("account_title")
    )


PAYING_ORGANISATION_SQL = """
SELECT o.org_id, o.bsb, o.account_nr, substr(o.account_title, 1, 32) AS account_title
FROM organisations o
JOIN (SELECT min(value) AS value FROM settings
      WHERE kind = 'VARIABLE' AND code = 'ORGID' AND active = 'Y'
      HAVING count(*) = 1) p ON o.org_id = p.value
"""


@dataclass(frozen=True)
class Organisation:
    org_id: str
    bsb: str
    account_nr: str
    account_title: str


def minimum_cents_for(day, dmin_cents: int) -> int:
    """Threshold for one run date: 0 on the last day of its month, else the minimum."""
    day = as_date(day)
    return 0 if (day + dt.timedelta(days=1)).month != day.month else dmin_cents


def minimum_settlement(spark: SparkSession, references: DataFrame, start, end) -> DataFrame:
    """Threshold in cents for every run date from ``start`` to ``end`` inclusive."""
    dmin = dollars_text_to_cents(resolve_reference(references, "DMIN"))
    return dates_between(spark, start, end, "run_date").select(
        "run_date",
        F.when(F.col("run_date") == F.last_day("run_date"), F.lit(0)).otherwise(F.lit(dmin)).cast("long").alias("minimum_cents"),
    )


MINIMUM_SETTLEMENT_SQL = """
SELECT CAST(d AS DATE) AS run_date,
       CAST(CASE WHEN CAST(d AS DATE) = last_day(CAST(d AS DATE)) THEN 0
            ELSE (SELECT CAST(value AS DECIMAL(18,4)) * 100 FROM reference_values WHERE reference_id = 'DMIN')
       END AS BIGINT) AS minimum_cents
FROM range(DATE '2025-11-01', DATE '2026-03-01', INTERVAL 1 DAY) t(d)
"""


class Variables:
    """Active values of kind VARIABLE.

    A code is checked when it is used: a job fails only if it needs a code that is missing
    or has several active rows, so an ambiguous setting a job does not read cannot stop it.
    """

    def __init__(self, rows: dict, kind: str = "VARIABLE"):
        self.kind = kind
        self._rows = rows

    def __getitem__(self, code: str) -> str:
        count, value = self._rows.get(code, (0, None))
        if count != 1:
            raise ConfigurationError(f"parameter {self.kind}/{code} has {count} active values")
        return value


@dataclass(frozen=True)
class RunSettings:
    """Everything a run needs from the fixed tables, resolved once."""

    variables: Variables
    dmin_cents: int
    organisation: Organisation | None
    offset: int | None = None

    def minimum_for(self, day) -> int:
        return minimum_cents_for(day, self.dmin_cents)


def resolve_run_settings(tables, need_organisation: bool = True, counter_sources: list | None = None) -> RunSettings:
    """Variables, the DMIN minimum and the paying organisation, fetched in one Spark job.

    Only the rows the run can use reach the driver: active VARIABLE settings, DMIN
    reference rows and organisations named by an active ORGID setting. With
    ``counter_sources`` (DataFrames with a ``lodgement_nr`` column) the same job also
    returns the highest lodgement counter issued, as ``offset``.
    """
    active = tables.settings.filter((F.col("active") == "Y") & (F.col("kind") == "VARIABLE"))
    settings_rows = active.select(F.lit("S").alias("src"), F.col("code").alias("k"), F.col("value").alias("a"), *[F.lit(None).cast("string").alias(c) for c in ("b", "c")])
    reference_rows = tables.references.filter(F.col("reference_id") == "DMIN").select(
        F.lit("R").alias("src"), F.col("reference_id").alias("k"), F.col("value").alias("a"), *[F.lit(None).cast("string").alias(c) for c in ("b", "c")]
    )
    parts = settings_rows.unionByName(reference_rows)
    if need_organisation:
        named = active.filter(F.col("code") == "ORGID").select(F.col("value").alias("org_id"))
        org_rows = tables.organisations.join(named, "org_id", "left_semi").select(
            F.lit("O").alias("src"), F.col("org_id").alias("k"), F.col("bsb").alias("a"), F.col("account_nr").alias("b"), F.col("account_title").alias("c")
        )
        parts = parts.unionByName(org_rows)
    for source in counter_sources or []:
        highest = source.agg(F.max(F.substring("lodgement_nr", 9, 7).try_cast("long")).cast("string").alias("a"))
        parts = parts.unionByName(
            highest.select(F.lit("C").alias("src"), F.lit(None).cast("string").alias("k"), "a", *[F.lit(None).cast("string").alias(c) for c in ("b", "c")])
        )
    rows = parts.collect()
    counters = [int(r["a"]) for r in rows if r["src"] == "C" and r["a"] is not None]
    offset = max(counters, default=0) if counter_sources else None

    codes: dict = {}
    for r in rows:
        if r["src"] == "S":
            count, first = codes.get(r["k"], (0, None))
            codes[r["k"]] = (count + 1, r["a"] if count == 0 else None)
    variables = Variables(codes)

    dmin_rows = [r for r in rows if r["src"] == "R"]
    if len(dmin_rows) != 1:
        raise ConfigurationError(f"reference DMIN has {len(dmin_rows)} values")
    dmin = dollars_text_to_cents(dmin_rows[0]["a"])

    organisation = None
    if need_organisation:
        org_id = variables["ORGID"]
        orgs = [r for r in rows if r["src"] == "O" and r["k"] == org_id]
        if len(orgs) != 1:
            raise ConfigurationError(f"{len(orgs)} organisations match the ORGID setting")
        o = orgs[0]
        organisation = Organisation(o["k"], o["a"], o["b"], o["c"][:32] if o["c"] is not None else None)
    return RunSettings(variables, dmin, organisation, offset)
