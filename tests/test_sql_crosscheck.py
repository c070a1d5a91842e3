"""Each query with an SQL statement of its result returns the same rows as DuckDB running it on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from ebbtide.plans import accounts, bars, orders, rebalance, research
from ebbtide.plans.sql import EXPECTED_SQL
from ebbtide.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

MODULES = [bars, research, accounts, orders, rebalance]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = job(name)(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(EXPECTED_SQL[name])
    cols = [d[0] for d in want.description]
    assert cols == got.columns, f"{name}: columns {got.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall(), name)
