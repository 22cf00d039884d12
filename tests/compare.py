"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, float_places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_places) for v in row) for row in rows)


def _close(a: tuple, b: tuple, rel: float) -> bool:
    """Rows equal in every field, floats allowed a relative difference of rel."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                return False
        elif x != y:
            return False
    return True


def _pair_off(missing: Counter, extra: Counter, rel: float) -> None:
    """Remove from both bags the rows that differ only by float rounding."""
    for row in list(missing.elements()):
        match = next((e for e in extra if extra[e] > 0 and _close(row, e, rel)), None)
        if match is not None:
            missing[row] -= 1
            extra[match] -= 1
    missing += Counter()
    extra += Counter()


def assert_same_rows(spark_df, duck_rows, float_places: int = 6):
    """Same bag of rows; floats are rounded, and rows left over may differ by 1e-9 relative."""
    got = bag([tuple(r) for r in spark_df.collect()], float_places)
    want = bag(duck_rows, float_places)
    missing = want - got
    extra = got - want
    if missing and extra and sum(missing.values()) <= 10_000:
        raw_got = bag([tuple(r) for r in spark_df.collect()], 15)
        raw_want = bag(duck_rows, 15)
        missing, extra = raw_want - raw_got, raw_got - raw_want
        _pair_off(missing, extra, 1e-9)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
