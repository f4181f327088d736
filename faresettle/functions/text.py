"""Fixed-width field expressions for the bank file and the reports.

Text fields are upper-cased (when asked) before they are padded or cut, because upper-casing
can lengthen text (``ß`` becomes ``SS``). NULL text is blank-filled so a record never shifts.
Numbers that do not fit their field fail the job through ``raise_error`` instead of being cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_bsb(bsb: Column) -> Column:
    """``062001`` -> ``062-001``; NULL stays NULL."""
    return F.concat(F.substring(bsb, 1, 3), F.lit("-"), F.substring(bsb, 4, 3))


def fit_left(text: Column, width: int, upper: bool = False) -> Column:
    """Left-aligned text blank-padded or cut to exactly ``width``; NULL becomes blanks."""
    value = F.coalesce(text, F.lit(""))
    if upper:
        value = F.upper(value)
    return F.rpad(value, width, " ")


def fit_right(text: Column, width: int) -> Column:
    """Right-aligned text blank-padded to at least ``width``; never cut."""
    value = F.coalesce(text, F.lit(""))
    return F.when(F.length(value) >= width, value).otherwise(F.lpad(value, width, " "))


def pad_left_wide(text: Column, width: int) -> Column:
    """Left-aligned text blank-padded to at least ``width``; never cut."""
    value = F.coalesce(text, F.lit(""))
    return F.when(F.length(value) >= width, value).otherwise(F.rpad(value, width, " "))


def blanks(width: int) -> Column:
    return F.lit(" " * width)


def zero_pad_number(number: Column, width: int, field: str) -> Column:
    """A non-negative whole number zero-padded to ``width``; negative, NULL or too wide fails."""
    text = number.cast("string")
    return (
        F.when(number.isNull(), F.raise_error(F.lit(f"bank file field {field} is missing")))
        .when(number < 0, F.raise_error(F.concat(F.lit(f"bank file field {field} is negative: "), text)))
        .when(F.length(text) > width, F.raise_error(F.concat(F.lit(f"bank file field {field} exceeds {width} digits: "), text)))
        .otherwise(F.lpad(text, width, "0"))
    )


def zero_pad_text(text: Column, width: int) -> Column:
    """Digits text left-padded with zeros to ``width``; NULL when longer than ``width``."""
    return F.when(F.length(text) <= width, F.lpad(text, width, "0"))


def zero_pad_text_strict(text: Column, width: int, field: str) -> Column:
    """As :func:`zero_pad_text`, but a missing or too long value fails the job."""
    return (
        F.when(text.isNull(), F.raise_error(F.lit(f"bank file field {field} is missing")))
        .when(F.length(text) > width, F.raise_error(F.concat(F.lit(f"bank file field {field} exceeds {width} characters: "), text)))
        .otherwise(F.lpad(text, width, "0"))
    )


def fit_text_strict(text: Column, width: int, field: str) -> Column:
    """Left-aligned text blank-padded to ``width``; a longer value fails the job, NULL becomes blanks."""
    return F.when(
        F.length(text) > width, F.raise_error(F.concat(F.lit(f"bank file field {field} exceeds {width} characters: "), text))
    ).otherwise(fit_left(text, width))


def six_digit_bsb(bsb: Column) -> Column:
    """The value itself; a missing one or any length but six fails the job."""
    return F.when(
        F.length(bsb) != 6, F.raise_error(F.concat(F.lit("bank file field bsb is not six characters: "), bsb))
    ).otherwise(required(bsb, "bsb"))


def required(text: Column, field: str) -> Column:
    """The value itself; a NULL fails the job."""
    return F.when(text.isNull(), F.raise_error(F.lit(f"bank file field {field} is missing"))).otherwise(text)
