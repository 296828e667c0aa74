"""Generic column helpers: recodes, bins, flags, labels, rounding, text parsing.

Each helper writes one SQL expression (CASE WHEN, comparisons, ``bround``)
and returns it as a Column through ``F.expr``: Catalyst sees the same tree as
a chain of ``when`` calls, it runs inside whole-stage code generation, and the
Python side builds it in a single call. Inputs are column names or SQL
expressions; the ``*_sql`` forms return the SQL text so helpers compose.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from diaryfuse.config import Bins

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ref(c: str) -> str:
    """SQL text for a column name (quoted) or an expression (parenthesised)."""
    if _IDENTIFIER.match(c):
        return f"`{c}`"
    return f"({c})"


def literal(v) -> str:
    """SQL literal for a Python value."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            raise ValueError("no SQL literal for infinite or NaN values")
        return repr(v) + "D"
    return str(int(v))


def recode_sql(c: str, mapping: Mapping | Iterable[tuple], default=None) -> str:
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    if not pairs:
        raise ValueError("recode needs at least one value")
    whens = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in pairs)
    tail = f" ELSE {literal(default)}" if default is not None else ""
    return f"CASE {ref(c)} {whens}{tail} END"


def recode(c: str, mapping: Mapping | Iterable[tuple], default=None) -> Column:
    """Map listed values to new ones in one step; anything else gives ``default``.

    Values are compared exactly (case and spaces count for text), so no value
    is recoded twice. NULL never matches a key.
    """
    return F.expr(recode_sql(c, mapping, default))


def recode_groups_sql(c: str, groups: Iterable[tuple[Iterable, object]]) -> str:
    whens = " ".join(f"WHEN {ref(c)} IN ({', '.join(literal(v) for v in values)}) THEN {literal(value)}"
                     for values, value in groups)
    return f"CASE {whens} END"


def recode_groups(c: str, groups: Iterable[tuple[Iterable, object]]) -> Column:
    """Map each group of values to one new value; unlisted values give NULL."""
    return F.expr(recode_groups_sql(c, groups))


def bin_sql(c: str, bins: Bins) -> str:
    x = ref(c)
    lower, upper = (">=", "<") if bins.closed == "left" else (">", "<=")
    whens = []
    for lo, hi, label in zip(bins.edges[:-1], bins.edges[1:], bins.labels):
        conds = []
        if not math.isinf(lo):
            conds.append(f"{x} {lower} {literal(float(lo))}")
        if not math.isinf(hi):
            conds.append(f"{x} {upper} {literal(float(hi))}")
        whens.append(f"WHEN {' AND '.join(conds) or 'TRUE'} THEN {literal(label)}")
    return f"CASE {' '.join(whens)} END"


def bin_values(c: str, bins: Bins) -> Column:
    """Label of the interval holding each value; NULL outside all intervals or for NULL."""
    return F.expr(bin_sql(c, bins))


def flag_sql(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def flag(condition: str) -> Column:
    """1 where the SQL ``condition`` holds, else 0; an unknown (NULL) condition gives 0."""
    return F.expr(flag_sql(condition))


def override_sql(c: str, condition: str, value) -> str:
    return f"CASE WHEN {condition} THEN {literal(value)} ELSE {ref(c)} END"


def override(c: str, condition: str, value) -> Column:
    """``value`` where ``condition`` holds; elsewhere, and where it is NULL, keep ``c``."""
    return F.expr(override_sql(c, condition, value))


def concat_labels_sql(*labels: str, missing: str = "NA") -> str:
    return "concat(" + ", ".join(f"coalesce({ref(x)}, {literal(missing)})" for x in labels) + ")"


def concat_labels(*labels: str, missing: str = "NA") -> Column:
    """Join labels with no separator, writing a NULL label as ``missing``."""
    return F.expr(concat_labels_sql(*labels, missing=missing))


def divide_round_half_even_sql(c: str, divisor: int, digits: int) -> str:
    return (f"CAST(bround(CAST({ref(c)} AS DECIMAL(38,0)) / CAST({int(divisor)} AS DECIMAL(38,0)), "
            f"{int(digits)}) AS DOUBLE)")


def divide_round_half_even(c: str, divisor: int, digits: int) -> Column:
    """``c / divisor`` rounded to ``digits`` decimals, an exact half going to the even digit.

    The quotient is formed in decimal arithmetic, so the half test sees the
    true quotient rather than its binary approximation.
    """
    return F.expr(divide_round_half_even_sql(c, divisor, digits))


# A number as typed: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
MISSING_TEXT = ("", "NA")


def is_missing_text_sql(c: str, markers: tuple[str, ...] = MISSING_TEXT) -> str:
    return f"({ref(c)} IS NULL OR trim({ref(c)}) IN ({', '.join(literal(m) for m in markers)}))"


def is_missing_text(c: str, markers: tuple[str, ...] = MISSING_TEXT) -> Column:
    """True for NULL or for text that is empty, blank or a missing-value marker."""
    return F.expr(is_missing_text_sql(c, markers))


def parse_text_number_sql(c: str, kind: str = "double") -> tuple[str, str]:
    """SQL for ``(value, unreadable)``; see :func:`parse_text_number`."""
    t = f"trim({ref(c)})"
    pattern = DECIMAL_TEXT if kind == "double" else INTEGER_TEXT
    typed = f"try_cast({t} AS {kind.upper()})"
    missing = is_missing_text_sql(c)
    value = f"CASE WHEN NOT {missing} AND {t} RLIKE {literal(pattern)} THEN {typed} END"
    unreadable = f"(NOT {missing} AND NOT coalesce({t} RLIKE {literal(pattern)} AND {typed} IS NOT NULL, FALSE))"
    return value, unreadable


def parse_text_number(c: str, kind: str = "double") -> tuple[Column, Column]:
    """Parse free text into a number.

    Returns ``(value, unreadable)``: surrounding spaces are removed; empty,
    blank and ``NA`` give NULL; text that is no number also gives NULL and
    sets ``unreadable``. ``NaN`` and infinities are never produced.
    """
    value, unreadable = parse_text_number_sql(c, kind)
    return F.expr(value), F.expr(unreadable)
