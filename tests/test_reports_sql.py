"""Every report that SQL can state is compared with DuckDB running its reference SQL.

The reference SQL of a report is the module constant named after it (``NAME_SQL``);
DuckDB sees each Parquet table as a view of the same name.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import duckdb
import pytest

import tablekit.plans
from bags import assert_same_bag


def _reports():
    found = []
    for info in pkgutil.iter_modules(tablekit.plans.__path__):
        mod = importlib.import_module(f"tablekit.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return found


REPORTS = _reports()


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def test_reports_found():
    assert len(REPORTS) >= 70


@pytest.mark.parametrize("fn,sql", REPORTS)
def test_matches_sql_small(spark, small_dir, fn, sql):
    df = fn(spark, small_dir)
    res = _duck(small_dir).execute(sql)
    assert [d[0].lower() for d in res.description] == [c.lower() for c in df.columns]
    assert_same_bag(df.collect(), res.fetchall())


@pytest.mark.parametrize("fn,sql", REPORTS)
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    df = fn(spark, odd_dir)
    assert_same_bag(df.collect(), _duck(odd_dir).execute(sql).fetchall())
