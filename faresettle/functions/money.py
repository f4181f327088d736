"""Money expressions. Amounts are whole cents; dollars are exact decimals, never doubles."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text such as "200.00", "-3", ".75"; surrounding blanks allowed.
PLAIN_DECIMAL = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def cents_to_dollars(cents: Column) -> Column:
    """Cents as two-decimal dollar text: 0 -> ``0.00``, 50 -> ``0.50``, -150 -> ``-1.50``.

    Exact decimal arithmetic; no grouping separators, no plus sign; NULL stays NULL.
    """
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)").cast("string")


def cents_to_dollars_legacy(cents: Column) -> Column:
    """The older report format: no leading zero before the point (50 -> ``.50``), and amounts
    under one cent prefixed with ``00`` (0 -> ``00.00``, -150 -> ``00-1.50``)."""
    short = F.regexp_replace(cents_to_dollars(cents), r"^(-?)0\.", "$1.")
    return F.when(cents < 1, F.concat(F.lit("00"), short)).otherwise(short)


def dollars_to_cents(text: Column) -> Column:
    """Dollar text times 100 as ``decimal(22,4)``, exactly; non-numeric text gives NULL.

    The result holds amounts of up to six decimals; one with more fails the job instead of being rounded.
    """
    finer = F.raise_error(F.concat(F.lit("dollar amount has more than six decimals: "), text)).cast("decimal(24,6)")
    parsed = F.when(text.rlike(r"\.[0-9]{6}[0-9]*[1-9]"), finer).otherwise(F.trim(text).try_cast("decimal(24,6)"))
    return F.when(text.rlike(PLAIN_DECIMAL), (parsed * F.lit(100)).cast("decimal(22,4)"))


def dollars_text_to_cents(value: str) -> int:
    """Driver-side twin of :func:`dollars_to_cents` for one setting; requires whole cents."""
    try:
        cents = Decimal(value.strip()) * 100
    except (InvalidOperation, AttributeError) as exc:
        raise ValueError(f"not a dollar amount: {value!r}") from exc
    if cents != cents.to_integral_value():
        raise ValueError(f"dollar amount has fractional cents: {value!r}")
    return int(cents)
