"""Numeric expressions: rounding, clipping and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, by scaling: ``rint(x * 10^d) / 10^d``.

    This is how the reports have always rounded; unlike ``round`` it does not
    move half-way values away from zero. NULL stays NULL.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]``; NULL stays NULL (``greatest``/``least`` would skip it)."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def text_to_double(text: Column, missing: Iterable[str]) -> Column:
    """Decimal text as a double; the listed tokens (and NULL) mean missing.

    Text that is neither a decimal number nor a missing token fails the job, as a
    corrupt export should not silently turn into gaps. That includes words and
    suffixes which a plain cast accepts, such as ``Infinity`` and ``1.5d``.
    """
    no_number = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
    return (
        F.when(text.isNull() | text.isin(list(missing)), F.lit(None).cast("double"))
        .when(text.rlike(DECIMAL_TEXT), text.cast("double"))
        .otherwise(no_number)
    )


def between(x: Column, bounds: tuple[float, float]) -> Column:
    """``lo <= x <= hi``; NULL when x is NULL, so a ``when`` falls through."""
    return (x >= F.lit(bounds[0])) & (x <= F.lit(bounds[1]))
