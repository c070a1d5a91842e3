"""Account configuration and the weighted contrarian portfolio.

Weights are resolved per (account, symbol): explicit where an account gives
any, else an equal share of its universe. The portfolio combines each
symbol's strategy returns by weight, per account and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.signals import stats_columns

# Capital assumed for an account that has no accounts row.
DEFAULT_STARTING_CAPITAL = 50000.0

# Tolerance on the weight sum before it counts as above one.
WEIGHT_SUM_TOLERANCE = 1e-9


def resolve_weights(universe: DataFrame, weights: DataFrame) -> DataFrame:
    """Target weight per distinct (account, symbol) of the universe, and the account's cash weight.

    An account with no weights rows splits 1/N over its N symbols
    (``explicit`` false). Otherwise each symbol takes its weights row, or 0
    without one. Invalid configurations pass through; see ``validate_weights``.
    """
    pairs = universe.select("account_id", "symbol").distinct()
    configured = weights.select("account_id").distinct().withColumn("has_weights", F.lit(True))
    per_account = pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_symbols"))
    resolved = (pairs
                .join(weights.select("account_id", "symbol", F.col("weight").alias("given")),
                      ["account_id", "symbol"], "left")
                .join(configured, "account_id", "left")
                .join(per_account, "account_id")
                .select("account_id", "symbol",
                        F.when(F.col("has_weights").isNotNull(), F.coalesce("given", F.lit(0.0)))
                        .otherwise(F.lit(1.0) / F.col("n_symbols")).alias("weight"),
                        F.col("has_weights").isNotNull().alias("explicit")))
    cash = resolved.groupBy("account_id").agg((F.lit(1.0) - F.sum("weight")).alias("cash_weight"))
    return resolved.join(cash, "account_id")


def validate_weights(accounts: DataFrame, universe: DataFrame, weights: DataFrame) -> DataFrame:
    """Configuration violations per account, ranked as the daily run checks them.

    1 ``empty_universe``, 2 ``unknown_symbol`` (per weights row outside the
    universe), 3 ``negative_weight`` (per row), 4 ``sum_above_one``. ``first``
    marks the account's lowest-ranked violation.
    """
    ids = (accounts.select("account_id")
           .unionByName(universe.select("account_id"))
           .unionByName(weights.select("account_id"))
           .distinct())
    configured = universe.select("account_id", "symbol").distinct()
    empty = (ids.join(configured.select("account_id").distinct(), "account_id", "left_anti")
             .select("account_id", F.lit("empty_universe").alias("violation"),
                     F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("double").alias("value"),
                     F.lit(1).alias("rank")))
    unknown = (weights.join(configured, ["account_id", "symbol"], "left_anti")
               .select("account_id", F.lit("unknown_symbol").alias("violation"), "symbol",
                       F.col("weight").alias("value"), F.lit(2).alias("rank")))
    negative = (weights.filter(F.col("weight") < 0)
                .select("account_id", F.lit("negative_weight").alias("violation"), "symbol",
                        F.col("weight").alias("value"), F.lit(3).alias("rank")))
    above = (weights.groupBy("account_id").agg(F.sum("weight").alias("value"))
             .filter(F.col("value") > 1 + WEIGHT_SUM_TOLERANCE)
             .select("account_id", F.lit("sum_above_one").alias("violation"),
                     F.lit(None).cast("string").alias("symbol"), "value", F.lit(4).alias("rank")))
    violations = empty.unionByName(unknown).unionByName(negative).unionByName(above)
    lowest = violations.groupBy("account_id").agg(F.min("rank").alias("lowest"))
    return (violations.join(lowest, "account_id")
            .select("account_id", "violation", "symbol", "value", "rank",
                    (F.col("rank") == F.col("lowest")).alias("first")))


def assert_valid_weights(violations: DataFrame) -> None:
    """Strict mode: fail the job when any violation exists (runs an action)."""
    first = violations.filter("first").orderBy("account_id").limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(f"invalid weights for account {row['account_id']}: {row['violation']}"
                         + (f" ({row['symbol']})" if row["symbol"] is not None else ""))


def account_settings(accounts: DataFrame) -> DataFrame:
    """Per account: starting capital and long-only flag."""
    return accounts.select("account_id", "starting_capital", "long_only")


def portfolio_returns(resolved_weights: DataFrame, returns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and date: ln(1 + sum of weight * (exp(trade return) - 1)) over positive weights.

    ``returns`` are the per-symbol trade returns without long-only; an account
    with ``long_only`` has its short days turned flat. Dates are the union of
    the contributors' dates and missing symbols are not renormalised. The
    map-side partial sum runs before the (account, date) shuffle.
    """
    positive = resolved_weights.filter(F.col("weight") > 0).select("account_id", "symbol", "weight")
    flags = accounts.select("account_id", "long_only")
    legs = (positive.join(flags, "account_id", "left")
            .join(returns.select("symbol", "et_date", "signal", "log_return", "trade_log_return"), "symbol"))
    flat = F.coalesce(F.col("long_only"), F.lit(False)) & (F.col("signal") < 0)
    trade = F.when(flat, F.col("log_return") * F.lit(0.0)).otherwise(F.col("trade_log_return"))
    contribution = F.col("weight") * F.expm1(F.coalesce(trade, F.lit(0.0)))
    total = (legs.groupBy("account_id", "et_date")
             .agg(F.count(F.lit(1)).alias("n_symbols"), F.sum(contribution).alias("s")))
    return total.select("account_id", "et_date", "n_symbols",
                        F.when(F.col("s") > -1.0, F.log1p("s")).alias("portfolio_log_return"))


def signal_turnover(resolved_weights: DataFrame, returns: DataFrame, accounts: DataFrame,
                    fee: float = 0.001) -> DataFrame:
    """Per account and date: how many signals changed, and the return after a fee on those changes only.

    A symbol's first row counts as unchanged. The fee is paid on the weight
    times the size of the change, so a flip pays twice and a held signal
    nothing. The net return is NULL if the costs leave nothing.
    """
    before = F.lag("signal").over(Window.partitionBy("symbol").orderBy("et_date"))
    moves = returns.select("symbol", "et_date", "signal", "log_return", "trade_log_return", before.alias("before"))
    legs = (resolved_weights.filter(F.col("weight") > 0).select("account_id", "symbol", "weight")
            .join(accounts.select("account_id", "long_only"), "account_id", "left").join(moves, "symbol"))
    flat = F.coalesce(F.col("long_only"), F.lit(False))
    held = [F.when(flat, F.greatest(F.col(c), F.lit(0))).otherwise(F.col(c)) for c in ("signal", "before")]
    change = F.when(F.col("before").isNull(), F.lit(0)).otherwise(F.abs(held[0] - held[1]))
    trade = F.when(flat & (F.col("signal") < 0), F.lit(0.0)).otherwise(F.coalesce("trade_log_return", F.lit(0.0)))
    totals = (legs.select("account_id", "et_date", "weight", change.alias("change"), trade.alias("trade"))
              .groupBy("account_id", "et_date")
              .agg(F.count(F.lit(1)).alias("n_symbols"), F.count_if(F.col("change") > 0).alias("n_changed"),
                   (F.lit(fee) * F.sum(F.col("weight") * F.col("change"))).alias("cost"),
                   F.sum(F.col("weight") * F.expm1("trade")).alias("gross")))
    net = F.col("gross") - F.col("cost")
    return totals.select("account_id", "et_date", "n_symbols", "n_changed",
                         (F.col("n_changed") / F.col("n_symbols")).alias("turnover"), "cost",
                         F.when(net > -1.0, F.log1p(net)).alias("net_log_return"))


def portfolio_equity(portfolio: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and date: starting capital compounded by the portfolio log returns to date."""
    w = (Window.partitionBy("account_id").orderBy("et_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    capital = F.coalesce(F.col("starting_capital"), F.lit(DEFAULT_STARTING_CAPITAL))
    return (portfolio.join(account_settings(accounts), "account_id", "left")
            .select("account_id", "et_date",
                    (capital * F.exp(F.coalesce(F.sum("portfolio_log_return").over(w), F.lit(0.0))))
                    .alias("equity")))


def portfolio_backtest(portfolio: DataFrame, accounts: DataFrame, periods: int = 252) -> DataFrame:
    """Per account: strategy statistics of the portfolio series and its final simulated equity."""
    r = F.col("portfolio_log_return")
    stats = portfolio.groupBy("account_id").agg(*stats_columns(r, periods),
                                                F.coalesce(F.sum(r), F.lit(0.0)).alias("total_log"))
    capital = F.coalesce(F.col("starting_capital"), F.lit(DEFAULT_STARTING_CAPITAL))
    return (stats.join(account_settings(accounts), "account_id", "left")
            .select("account_id", F.col("n_trades").alias("n_days"), "win_rate", "compound_return",
                    "daily_sharpe", "annualized_sharpe",
                    (capital * F.exp("total_log")).alias("final_equity")))


__all__ = ["resolve_weights", "validate_weights", "assert_valid_weights", "portfolio_returns",
           "portfolio_equity", "portfolio_backtest", "DEFAULT_STARTING_CAPITAL"]
