"""Column expressions.

All of these are built from Spark's own functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "safe_ratio", "parse_decimal_comma", "month_start",
    "months_whole", "months_crossed", "erfc", "normal_cdf", "normal_two_sided_p",
    "valid_status", "EXCLUDED_ORDER_STATUSES", "zero_pad", "first_token",
    "parse_percent", "format_amount", "int_range",
]

# Order statuses that do not count as a valid (paid, kept) order.
EXCLUDED_ORDER_STATUSES = ("Cancelled", "Returned")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den, default=None) -> Column:
    """``num / den`` as double; ``default`` (NULL when None) on a zero divisor.

    ``try_divide`` avoids the ANSI divide-by-zero error, and both sides are
    cast to double first so integer or decimal inputs never truncate.
    """
    q = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    if default is None:
        return q
    return F.coalesce(q, F.lit(default).cast("double"))


def parse_decimal_comma(c, scale: int = 2, precision: int = 18) -> Column:
    """Text such as ``'12,5'`` or ``' -3,25 '`` to a decimal; bad text to NULL.

    The comma is the decimal mark and there is no thousands separator.
    """
    text = F.trim(col_of(c))
    normalised = F.translate(text, ",", ".")
    return F.when(F.length(text) > 0, normalised).try_cast(
        f"decimal({precision},{scale})")


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def months_crossed(start, end) -> Column:
    """Number of month boundaries between two dates (calendar month index)."""
    s, e = F.to_date(col_of(start)), F.to_date(col_of(end))
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def months_whole(start, end) -> Column:
    """Whole months elapsed from ``start`` to ``end`` (31 Jan -> 1 Feb is 0)."""
    crossed = months_crossed(start, end)
    s, e = F.to_date(col_of(start)), F.to_date(col_of(end))
    return F.when(F.dayofmonth(e) < F.dayofmonth(s), crossed - 1).otherwise(crossed)


def erfc(x) -> Column:
    """Complementary error function, relative error below 1.2e-7.

    Chebyshev-fitted form from Numerical Recipes (``erfcc``); valid for any
    real argument.
    """
    xc = col_of(x)
    z = F.abs(xc)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coeffs = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    ans = t * F.exp(-(z * z) + poly)
    return F.when(xc >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_cdf(z) -> Column:
    """Standard normal distribution function Phi(z) = erfc(-z / sqrt 2) / 2."""
    return erfc(-col_of(z) / F.lit(math.sqrt(2.0))) / F.lit(2.0)


def normal_two_sided_p(z) -> Column:
    """Two-sided p-value ``2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2)``."""
    return erfc(F.abs(col_of(z)) / F.lit(math.sqrt(2.0)))


def valid_status(c="status", excluded=EXCLUDED_ORDER_STATUSES) -> Column:
    """True for a non-null status that is not one of ``excluded`` (exact)."""
    s = col_of(c)
    return s.isNotNull() & ~s.isin(*excluded)


def zero_pad(c, width: int) -> Column:
    """Left-pad text with zeros to ``width``; longer text is left unchanged."""
    s = col_of(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def first_token(c, sep: str = " ") -> Column:
    """The text before the first ``sep`` (the whole text if none)."""
    return F.substring_index(col_of(c), sep, 1)


def parse_percent(c) -> Column:
    """``'90.57%'`` to 90.57; unreadable text to NULL."""
    return F.regexp_replace(F.trim(col_of(c)), "%+$", "").try_cast("double")


def format_amount(c, places: int = 2) -> Column:
    """Number as text with thousands separators: 1234.5 -> '1,234.50'."""
    return F.format_number(col_of(c).cast("double"), places)


def int_range(lo, hi) -> Column:
    """Inclusive integer array from lo to hi; empty when hi < lo (never counts down)."""
    return F.when(col_of(hi) >= col_of(lo), F.sequence(col_of(lo), col_of(hi))) \
        .otherwise(F.array().cast("array<int>"))
