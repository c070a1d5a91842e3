"""False discovery rates of screened symbols against their definition."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.normal import upper_tail
from ebbtide.operators import discovery as D
from ebbtide.operators import signals as S
from ebbtide.plans import research
from tests.helpers import bars, by_key, closes_from_returns


def rates(p_values):
    m = len(p_values)
    share = {x: x * (m / sum(p <= x for p in p_values)) for x in p_values}
    return {p: min(share[x] for x in p_values if x >= p) for p in p_values}


def test_upper_tail_keeps_its_digits(spark):
    values = [i / 7 for i in range(-60, 250)] + [0.0, 2.999999, 3.0, 37.5]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", upper_tail(F.col("v")).alias("p")).collect()
    for row in found:
        assert row["p"] == pytest.approx(math.erfc(row["v"] / math.sqrt(2)) / 2, rel=1e-11, abs=0)


def test_stated_rates(spark, scratch_dir):
    tests = spark.createDataFrame(list(zip("dbca", [0.5, 0.02, 0.04, 0.01])), "symbol string, p_value double")
    found = by_key(D.false_discovery_rates(tests, "symbol", f"{scratch_dir}/t"), "p_value")
    assert {p: row["q_value"] for p, row in found.items()} == pytest.approx({0.01: 0.04, 0.02: 0.04, 0.04: 0.16 / 3, 0.5: 0.5})


def test_rates_equal_their_definition_with_ties(spark, scratch_dir):
    rng = random.Random(8)
    values = [rng.choice([rng.random(), rng.random() ** 4, 0.5, 0.25, 1e-300]) for _ in range(300)]
    tests = spark.createDataFrame([(f"s{i}", p) for i, p in enumerate(values)], "symbol string, p_value double").repartition(6)
    found = D.false_discovery_rates(tests, "symbol", f"{scratch_dir}/t").collect()
    want = rates(values)
    assert len(found) == 300
    for row in found:
        assert row["q_value"] == pytest.approx(want[row["p_value"]], rel=1e-12) and row["q_value"] >= row["p_value"]


def test_only_a_steady_reverting_symbol_is_discovered(spark, scratch_dir):
    rng = random.Random(2)
    closes = {f"luck{i}": closes_from_returns([rng.gauss(0, 0.01) for _ in range(120)]) for i in range(30)}
    closes["steady"] = closes_from_returns([(0.01 + rng.gauss(0, 0.005)) * (-1) ** i for i in range(120)])
    closes["flat"], closes["short"] = [100.0] * 30, [100.0, 101.0]
    found = by_key(D.edge_discovery(S.trade_returns(bars(spark, closes)), f"{scratch_dir}/t"), "symbol")
    assert "short" not in found and len(found) == 32
    assert [symbol for symbol, row in found.items() if row["discovered"]] == ["steady"] and found["steady"]["edge_holds"]
    assert found["flat"]["p_value"] == 0.5 and 0 < found["steady"]["p_value"] < 1e-12


def test_discoveries_agree_with_statistics_and_gate(spark, sf001):
    found = by_key(research.edge_discovery(spark, sf001), "symbol")
    stats, gate = by_key(research.strategy_stats(spark, sf001), "symbol"), by_key(research.edge_gate(spark, sf001), "symbol")
    assert set(found) == {symbol for symbol, row in stats.items() if row["n_trades"] >= 2}
    want = rates([row["p_value"] for row in found.values()])
    for symbol, row in found.items():
        assert row["t_stat"] == pytest.approx(stats[symbol]["daily_sharpe"] * math.sqrt(row["n_trades"]), rel=1e-9, abs=1e-12)
        assert row["edge_holds"] == gate[symbol]["edge_holds"] and row["q_value"] == pytest.approx(want[row["p_value"]], rel=1e-12)
