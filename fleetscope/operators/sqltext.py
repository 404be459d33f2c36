"""Helpers that render rule lists as SQL text for the SQL twins of the jobs."""

from __future__ import annotations

from collections.abc import Iterable


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def sql_list(values: Iterable[str]) -> str:
    return ", ".join(sql_str(v) for v in values)


def sql_like_any(expr: str, patterns: Iterable[str]) -> str:
    return "(" + " OR ".join(f"{expr} LIKE {sql_str(p.lower())}" for p in patterns) + ")"


def sql_first_match(cases: Iterable[tuple[str, str]], default: str) -> str:
    """CASE over (condition, value) pairs in order."""
    body = " ".join(f"WHEN {cond} THEN {value}" for cond, value in cases)
    return f"CASE {body} ELSE {default} END"
