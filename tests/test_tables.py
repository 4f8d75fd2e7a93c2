"""Every query with reference SQL, run on the given tables and on DuckDB."""

import math
import os
from datetime import timezone

import duckdb
import pytest

from linkrank.plans import queries
from linkrank.plans.reference_sql import reference_sql
from linkrank.streaming import jobs as streams

TABLES = ["link_lines", "dump_manifest", "link_edges", "page_ranks"]
SQL = reference_sql()


def _query(name):
    return getattr(queries, name, None) or getattr(streams, name)


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6e}" if isinstance(x, float) else str(x))) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    # The small copy of the tables with nulls, repeated rows and repeated keys,
    # when it is there; otherwise the smallest scale.
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, odd_dir, name):
    got = sorted((tuple(_norm(x) for x in r) for r in _query(name)(spark, odd_dir).collect()), key=_sort_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(SQL[name]).fetchall()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
