"""Numeric column expressions: parsing text amounts and safe arithmetic.

Everything here returns a ``Column`` built from native Spark expressions, so
it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.  Anything else is not a
# number, even where Spark's own cast would accept it (``12d``, ``Infinity``).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MONEY = "decimal(38,6)"

# White space stripped around text: space, tab, line feed, carriage return,
# form feed and vertical tab (the characters a regex ``\s`` matches).
WHITESPACE = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (not only spaces).

    A character-set ``trim`` works on the bytes directly, without running a
    regular expression per row.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_number(c: Column | str) -> Column:
    """Read text as a double; text that is not a plain decimal number is NULL.

    Surrounding blanks are ignored, so ``' 5 '`` is 5 and ``'1.2e2'`` is 120,
    while ``''``, ``'N/A'``, ``'12d'`` and ``'$5'`` are NULL.
    """
    text = strip_blanks(c)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def number_text_unreadable(c: Column | str) -> Column:
    """True where the text is present (it may be empty) but is not a number."""
    text = strip_blanks(c)
    return _col(c).isNotNull() & ~text.rlike(DECIMAL_TEXT_PATTERN)


def clean_accounting_text(c: Column | str) -> Column:
    """Rewrite accounting-style text into plain number text.

    The rules apply in this order: ``(`` becomes ``--``, ``--`` becomes ``-``,
    ``- 0`` becomes ``0``, then ``)`` and ``,`` are removed and blanks trimmed.
    So ``(1,234)`` becomes ``-1234`` and ``( 0)`` becomes ``0``.
    """
    # Literal replacements (left to right, non-overlapping), no regex per row.
    text = F.replace(_col(c), F.lit("("), F.lit("--"))
    text = F.replace(text, F.lit("--"), F.lit("-"))
    text = F.replace(text, F.lit("- 0"), F.lit("0"))
    text = F.translate(text, "),", "")
    return strip_blanks(text)


def parse_accounting(c: Column | str) -> Column:
    """Accounting-style text to a double: ``(1,234)`` is -1234, ``$5`` is NULL."""
    return parse_number(clean_accounting_text(c))


def accounting_unreadable(c: Column | str) -> Column:
    """True where accounting text is present and not empty but fails cleaning."""
    return (
        _col(c).isNotNull()
        & (strip_blanks(c) != "")
        & parse_accounting(c).isNull()
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` that never raises: ``x/0`` is +-Infinity, ``0/0`` and NaN are NULL.

    A NULL on either side gives NULL.  Infinite inputs follow IEEE rules, and
    any NaN result (``inf/inf``) becomes NULL.
    """
    a = _col(numerator).cast("double")
    b = _col(denominator).cast("double")
    by_zero = (
        F.when(a > 0, F.lit(float("inf")))
        .when(a < 0, F.lit(float("-inf")))
    )
    quotient = F.when(b == 0, by_zero).otherwise(F.try_divide(a, b))
    return nan_to_null(quotient)


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by NULL in a double column."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def change_ratio(current: Column | str, previous: Column | str) -> Column:
    """Relative change ``current / previous - 1`` with :func:`ratio` semantics."""
    return ratio(current, previous) - F.lit(1.0)


def fixed_part(c: Column | str) -> Column:
    """A double as ``decimal(38,6)`` if that holds its value, else NULL.

    Sums of such decimals don't depend on the order of rows.
    """
    fixed = _col(c).try_cast(MONEY)
    return F.when(fixed.cast("double") == _col(c), fixed)


def floating_part(c: Column | str) -> Column:
    """A double that :func:`fixed_part` can't hold, being too large or too fine; NULL for others."""
    return F.when(fixed_part(c).isNull(), _col(c))


def joined_parts(fixed: Column, floating: Column) -> Column:
    """The total, as a double, of a sum of fixed parts and one of floating parts; 0 if both are NULL."""
    return F.coalesce(fixed.cast("double"), F.lit(0.0)) + F.coalesce(floating, F.lit(0.0))


def money_sum(c: Column | str) -> Column:
    """Sum of amounts of any size as a double, 0 if there are none; amounts with up to six decimals add up exactly."""
    return joined_parts(F.sum(fixed_part(c)), F.sum(floating_part(c)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL or the group is empty."""
    return F.coalesce(F.sum(_col(c).cast("double")), F.lit(0.0))


def strict_sum(c: Column | str, window=None) -> Column:
    """Sum that is NULL as soon as one value in the group is NULL.

    With ``window`` (a ``WindowSpec``) it is computed over that window.
    """
    x = _col(c)
    parts = [F.count(x), F.count(F.lit(1)), F.sum(x.cast("double"))]
    if window is not None:
        parts = [p.over(window) for p in parts]
    filled, rows, total = parts
    return F.when(filled == rows, total)


def format_percent(c: Column | str, digits: int = 1) -> Column:
    """Fraction to percent text: 0.126 gives ``12.6%``; -0.0004 gives ``0.0%``.

    Rounds half to even at ``digits`` places after scaling by 100.
    """
    scaled = F.bround(_col(c) * F.lit(100.0), digits)
    as_text = scaled.cast(f"decimal(38,{digits})").cast("string")
    return F.when(scaled.isNotNull(), F.concat(as_text, F.lit("%")))


def format_thousands(c: Column | str) -> Column:
    """Number to text with thousands separators and no decimals, halves to even: ``1,234,567``; -0.3 gives ``0``."""
    # Adding zero takes the sign off a negative zero.
    return F.format_number(F.bround(_col(c).cast("double"), 0) + F.lit(0.0), 0)
