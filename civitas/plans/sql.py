"""SQL fragments shared by the statements of expected results, run on DuckDB.

The analyses run on Spark; each one also has a plain SQL statement that
states what it returns, used by the tests to check the Spark plan against an
independent engine.  These helpers spell the shared cleaning rules once.
"""

from __future__ import annotations

from civitas.functions.dates import MDY_TEXT_PATTERN
from civitas.functions.numbers import DECIMAL_TEXT_PATTERN
from civitas.functions.text import TITLE_WORD_STARTS


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def number(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL_TEXT_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def accounting(x: str) -> str:
    t = f"regexp_replace({x}, '\\(', '--', 'g')"
    t = f"regexp_replace({t}, '--', '-', 'g')"
    t = f"regexp_replace({t}, '- 0', '0', 'g')"
    t = f"regexp_replace({t}, '[),]', '', 'g')"
    return number(t)


def key(x: str) -> str:
    return f"upper({trimmed(x)})"


def title(x: str) -> str:
    starts = ", ".join(f"'{s}'" for s in TITLE_WORD_STARTS)
    chars = f"string_split({x}, '')"
    return (
        f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform({chars}, lambda c, i: "
        f"CASE WHEN i = 1 OR {chars}[i - 1] IN ({starts}) THEN upper(c) ELSE lower(c) END), '') END)"
    )


def humanized(x: str) -> str:
    return title(f"replace({x}, '_', ' ')")


def ratio(a: str, b: str) -> str:
    q = f"(({a})::DOUBLE / ({b})::DOUBLE)"
    return (
        f"(CASE WHEN ({b}) = 0 THEN (CASE WHEN ({a}) > 0 THEN 'Infinity'::DOUBLE "
        f"WHEN ({a}) < 0 THEN '-Infinity'::DOUBLE END) "
        f"WHEN isnan({q}) THEN NULL ELSE {q} END)"
    )


def exact_sum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def mdy_date(x: str) -> str:
    t = f"replace({x}, ' 0:00:00', '')"
    return f"(CASE WHEN regexp_matches({t}, '{MDY_TEXT_PATTERN}') THEN TRY_CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"


def place(state: str, county: str) -> str:
    return f"regexp_replace(coalesce({state}, 'NA') || coalesce({county}, 'NA'), '^0', '')"
