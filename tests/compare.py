"""Compare a job's DataFrame with its brute-force expectation as multisets
of rows, normalizing values so equal values compare equal."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter
from decimal import Decimal

from tests import bruteforce as R

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return R.number_text(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, str):
        s = v
        if s[:1] in ("{", "[") :
            try:
                return R.canonical_json(json.loads(s, parse_float=Decimal))
            except ValueError:
                return s
        if NUMBER.fullmatch(s) and not re.fullmatch(r"0[0-9]+", s.lstrip("-")):
            return R.number_text(Decimal(s))
        return s
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(norm(x) for x in row) for row in df.collect()]


def compare(df, columns, expected_rows, limit=8):
    """Return a list of problems (empty when the DataFrame matches)."""
    problems = []
    if list(df.columns) != list(columns):
        problems.append(f"columns {df.columns} != {columns}")
        return problems
    got = Counter(rows_of(df))
    want = Counter(tuple(norm(x) for x in row) for row in expected_rows)
    if got != want:
        extra = list((got - want).elements())
        missing = list((want - got).elements())
        problems.append(f"{len(extra)} unexpected rows, {len(missing)} missing rows (of {sum(want.values())})")
        for row in sorted(extra, key=repr)[:limit]:
            problems.append(f"  unexpected {row}")
        for row in sorted(missing, key=repr)[:limit]:
            problems.append(f"  missing    {row}")
    return problems
