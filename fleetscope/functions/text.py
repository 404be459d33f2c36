"""Column helpers shared by the operators (all JVM-side expressions)."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (no time zone is applied), foldable and
    pushable to the Parquet scan."""
    stamp = as_datetime(value).isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ '{stamp}'")


def last_days(col: Column, as_of, days: int = 7) -> Column:
    """``as_of - days < col <= as_of``."""
    end = as_datetime(as_of)
    return (col > ts_literal(end - dt.timedelta(days=days))) & (col <= ts_literal(end))


def fold(col: Column) -> Column:
    """Comparison key for names: case and trailing blanks ignored."""
    return F.lower(F.rtrim(col))


def like_any(lowered: Column, patterns: Iterable[str]) -> Column:
    """Case-insensitive SQL LIKE against any pattern.

    ``lowered`` must already be lower-cased; each pattern is lower-cased
    here, so Catalyst turns simple patterns into contains / startsWith.
    """
    cond = F.lit(False)
    for pattern in patterns:
        cond = cond | lowered.like(pattern.lower())
    return cond


def week_start(ts: Column) -> Column:
    """Saturday 00:00 on or before ``ts`` (weeks run Saturday to Friday)."""
    day = F.to_date(ts)
    return F.date_sub(day, F.dayofweek(day) % 7).cast("timestamp_ntz")


def null_safe_keys(left_alias: str, right_alias: str, cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left_alias}.{c}").eqNullSafe(F.col(f"{right_alias}.{c}"))
    return cond


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Sorted distinct non-NULL values of an array, joined; '' when empty."""
    return F.array_join(F.array_sort(F.array_distinct(values)), sep)


def quote_name(col: Column) -> Column:
    """Bracket-quoted identifier, doubling any closing bracket."""
    return F.concat(F.lit("["), F.replace(col, F.lit("]"), F.lit("]]")), F.lit("]"))


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern as an anchored Java regex (for rlike)."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append("[\\s\\S]*")
        elif ch == "_":
            out.append("[\\s\\S]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


_REGEX_META = set(".^$*+?()[]{}|\\")


def literal_prefix(pattern: str) -> str:
    """The literal text an anchored regex must start with ('' if none)."""
    if not pattern.startswith("^"):
        return ""
    out, i = [], 1
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern) and not pattern[i + 1].isalnum():
            out.append(pattern[i + 1])
            i += 2
            continue
        if ch in _REGEX_META:
            break
        out.append(ch)
        i += 1
    if i < len(pattern) and pattern[i] in "*?{" and out:
        out.pop()
    return "".join(out)


def matches(col: Column, pattern: str) -> Column:
    """``col rlike pattern``, preceded by a cheap ``startswith`` on the
    pattern's literal prefix so most rows never reach the regex engine."""
    prefix = literal_prefix(pattern)
    return col.startswith(prefix) & col.rlike(pattern) if prefix else col.rlike(pattern)
