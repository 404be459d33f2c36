"""Order-insensitive comparison of a DataFrame with SQL output."""

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(df, duck, sql, columns=None):
    columns = columns or df.columns
    got = rows_of(df.select(*columns).collect())
    rel = duck.sql(sql)
    names = rel.columns
    want = rows_of(tuple(r[names.index(c)] for c in columns) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return got
