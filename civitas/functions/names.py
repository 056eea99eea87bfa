"""Column-name normalisation for exported tables.

Portal exports and spreadsheets carry display headers such as
``Expenditures FY21 ($000,000)`` or ``jobType``.  Jobs address columns by
snake-case names, so every reader passes its header through
:func:`clean_names` first.  This works on the schema only, on the driver; no
data rows are touched.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame

# Symbols that carry meaning in a header and are spelled out, not dropped.
SYMBOL_WORDS = {"%": "_percent_", "#": "_number_"}
# Quote characters that are removed without leaving a word break.
DROPPED_QUOTES = ("'", '"')


def _ascii(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def clean_name(name: str) -> str:
    """One header to snake case: ``jobType`` gives ``job_type``, ``2020 Total``
    gives ``x2020_total``, an empty header gives ``x``."""
    text = _ascii(str(name))
    for quote in DROPPED_QUOTES:
        text = text.replace(quote, "")
    for symbol, word in SYMBOL_WORDS.items():
        text = text.replace(symbol, word)
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_").lower()
    if not text:
        text = "x"
    if text[0].isdigit():
        text = "x" + text
    return text


def clean_names(names) -> list[str]:
    """Clean every header and make the results unique: repeats get ``_2``, ``_3``."""
    taken: set[str] = set()
    out = []
    for name in names:
        base = clean_name(name)
        candidate, copy = base, 1
        while candidate in taken:
            copy += 1
            candidate = f"{base}_{copy}"
        taken.add(candidate)
        out.append(candidate)
    return out


def humanize_name(name: str, word_starts: str = " -/+(") -> str:
    """A column name as a display label: ``personal_income`` gives ``Personal Income``.

    Underscores become spaces, then a letter is upper case at the start and
    after a space, hyphen, slash, plus sign or opening parenthesis, and lower
    case elsewhere; the same rule as :func:`civitas.functions.title_case`,
    applied to names on the driver instead of to data rows.
    """
    text = name.replace("_", " ")
    out = []
    for i, ch in enumerate(text):
        out.append(ch.upper() if i == 0 or text[i - 1] in word_starts else ch.lower())
    return "".join(out)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its unique snake-case name."""
    return df.toDF(*clean_names(df.columns))


def name_columns(df: DataFrame, names) -> DataFrame:
    """Name the columns of a headerless table by position."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def resolve_positions(columns, spec) -> list[str]:
    """Resolve 1-based positions, inclusive ``(first, last)`` ranges and names.

    ``resolve_positions(cols, [1, (3, 5), "name"])`` selects the first column,
    the third to fifth, and ``name``.
    """
    columns = list(columns)
    out: list[str] = []
    for item in spec:
        if isinstance(item, str):
            if item not in columns:
                raise ValueError(f"no column named {item!r}")
            out.append(item)
        elif isinstance(item, tuple):
            first, last = item
            out.extend(columns[first - 1:last])
        else:
            out.append(columns[int(item) - 1])
    return out
