"""Text column expressions: keys, labels and codes.

All functions are native Spark expressions (higher-order array functions
included), so none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions.numbers import strip_blanks

# Characters after which a title-cased word starts again: space, hyphen,
# slash, plus sign and opening parenthesis.
TITLE_WORD_STARTS = (" ", "-", "/", "+", "(")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def normalize_key(c: Column | str) -> Column:
    """Matching key for dirty names: blanks around removed, upper case."""
    return F.upper(strip_blanks(c))


def normalize_code(c: Column | str, allowed=None) -> Column:
    """Trimmed upper-case code; with ``allowed``, any other value is NULL."""
    key = normalize_key(c)
    if allowed is None:
        return key
    return F.when(key.isin(list(allowed)), key)


def title_case(c: Column | str, word_starts=TITLE_WORD_STARTS) -> Column:
    """Title case: upper case at the start and after each word-start character.

    Every other letter is lower-cased, Unicode letters included, so
    ``CHILDREN'S`` gives ``Children's`` and ``HEALTH+HOSPITALS`` gives
    ``Health+Hospitals``.  NULL stays NULL.
    """
    chars = F.split(_col(c), "")
    starts = F.array(*[F.lit(s) for s in word_starts])

    def case_char(ch: Column, i: Column) -> Column:
        after_start = F.array_contains(starts, F.get(chars, i - 1))
        return F.when((i == 0) | after_start, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(_col(c).isNotNull(), F.array_join(F.transform(chars, case_char), ""))


def humanize(c: Column | str) -> Column:
    """Column-name style text to a label: underscores to spaces, then title case."""
    return title_case(F.translate(_col(c), "_", " "))


def paste_codes(*parts: Column | str) -> Column:
    """Concatenate code parts, writing a NULL part as the text ``NA``."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("NA")) for p in parts])


def strip_one_leading_zero(c: Column | str) -> Column:
    """Remove exactly one leading ``0`` if present (``012`` gives ``12``)."""
    return F.regexp_replace(_col(c), "^0", "")


def place_code(state_code: Column | str, county_code: Column | str) -> Column:
    """Five-character place code from three-digit state and county codes.

    ``('012', '086')`` gives ``12086``, ``('001', '001')`` gives ``01001`` and
    a place abroad ``('EUR', NULL)`` gives ``EURNA``.
    """
    return strip_one_leading_zero(paste_codes(state_code, county_code))


def recode(c: Column | str, mapping: dict) -> Column:
    """Map values through ``mapping``; an unmatched or NULL value is NULL."""
    x = _col(c)
    out = None
    for key, value in mapping.items():
        out = F.when(x == F.lit(key), F.lit(value)) if out is None else out.when(x == F.lit(key), F.lit(value))
    return out if out is not None else F.lit(None)


def sign_class(c: Column | str, positive: str = "Positive", negative: str = "Negative") -> Column:
    """``Positive`` above zero, ``Negative`` below, empty text for zero or NULL."""
    x = _col(c)
    return F.when(x > 0, F.lit(positive)).when(x < 0, F.lit(negative)).otherwise(F.lit(""))


def is_in_keep_null(c: Column | str, values) -> Column:
    """``c`` is one of ``values``; a NULL ``c`` is not in the list (never NULL)."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def not_in_keep_null(c: Column | str, values) -> Column:
    """``c`` is not one of ``values``; rows with NULL ``c`` are kept."""
    return ~is_in_keep_null(c, values)
