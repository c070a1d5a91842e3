"""DuckDB SQL that states the result of a query over the same input tables.

Each statement runs with every input table registered as a view under its
own name. Queries whose result SQL cannot state plainly have no entry.
"""

from __future__ import annotations

from ebbtide.plans.accounts import (
    DAILY_EQUITY_SQL,
    DRAWDOWN_SERIES_SQL,
    DRAWDOWN_STATS_SQL,
    PNL_STATS_SQL,
    PORTFOLIO_BACKTEST_SQL,
    PORTFOLIO_EQUITY_SQL,
    PORTFOLIO_RETURNS_SQL,
    RESOLVE_WEIGHTS_SQL,
    RETURN_SUMMARY_SQL,
    RISK_RATIOS_SQL,
    STREAKS_SQL,
    SYMBOL_BREAKDOWN_SQL,
    VALIDATE_WEIGHTS_SQL,
)
from ebbtide.plans.bars import (
    BAR_COVERAGE_SQL,
    BAR_QUALITY_SQL,
    CLEAN_BARS_SQL,
    CLOSED_BAR_SIGNALS_SQL,
    LAST_TWO_CLOSED_BARS_SQL,
)
from ebbtide.plans.orders import (
    MOC_FILL_VS_CLOSE_SQL,
    OPEN_ORDERS_SQL,
    ORDER_HISTORY_EXPORT_SQL,
    ORDER_HISTORY_SQL,
    POSITION_LEDGER_SQL,
    POSITION_RECONCILIATION_SQL,
    RECENT_ORDERS_SQL,
    STRATEGY_ORDER_OUTCOMES_SQL,
)
from ebbtide.plans.rebalance import (
    CLASSIFY_ERRORS_SQL,
    DECISION_DIGEST_SQL,
    NEW_TICKETS_SQL,
    ORDER_TICKETS_SQL,
    ORPHAN_ORDERS_SQL,
    POSITION_STATE_SQL,
    REBALANCE_INPUTS_SQL,
    REBALANCE_PLAN_SQL,
    RUN_GATE_SQL,
    TRADE_WINDOW_SQL,
)
from ebbtide.plans.research import (
    EDGE_GATE_SQL,
    EQUITY_CURVE_SQL,
    MOMENTUM_DIAGNOSIS_SQL,
    NET_OF_FEE_STATS_SQL,
    REGRESSION_SIGNAL_SQL,
    ROLLING_EDGE_MONITOR_SQL,
    SIGNAL_RESEARCH_SQL,
    SPLIT_BUCKETS_SQL,
    STRATEGY_STATS_SQL,
    TRADE_RETURNS_SQL,
    UNIVERSE_EDGE_SCREEN_SQL,
)

EXPECTED_SQL: dict[str, str] = {
    "bar_ingest": CLEAN_BARS_SQL,
    "bar_coverage": BAR_COVERAGE_SQL,
    "last_two_closed_bars": LAST_TWO_CLOSED_BARS_SQL,
    "trade_returns": TRADE_RETURNS_SQL,
    "split_buckets": SPLIT_BUCKETS_SQL,
    "edge_gate": EDGE_GATE_SQL,
    "strategy_stats": STRATEGY_STATS_SQL,
    "equity_curve": EQUITY_CURVE_SQL,
    "momentum_diagnosis": MOMENTUM_DIAGNOSIS_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "open_orders": OPEN_ORDERS_SQL,
    "recent_orders": RECENT_ORDERS_SQL,
    "position_ledger": POSITION_LEDGER_SQL,
    "trade_window": TRADE_WINDOW_SQL,
    "run_gate": RUN_GATE_SQL,
    "position_state": POSITION_STATE_SQL,
    "classify_errors": CLASSIFY_ERRORS_SQL,
    "resolve_weights": RESOLVE_WEIGHTS_SQL,
    "daily_equity": DAILY_EQUITY_SQL,
    "return_summary": RETURN_SUMMARY_SQL,
    "bar_quality": BAR_QUALITY_SQL,
    "closed_bar_signals": CLOSED_BAR_SIGNALS_SQL,
    "strategy_order_outcomes": STRATEGY_ORDER_OUTCOMES_SQL,
    "moc_fill_vs_close": MOC_FILL_VS_CLOSE_SQL,
    "position_reconciliation": POSITION_RECONCILIATION_SQL,
    "net_of_fee_stats": NET_OF_FEE_STATS_SQL,
    "signal_research": SIGNAL_RESEARCH_SQL,
    "universe_edge_screen": UNIVERSE_EDGE_SCREEN_SQL,
    "rolling_edge_monitor": ROLLING_EDGE_MONITOR_SQL,
    "validate_weights": VALIDATE_WEIGHTS_SQL,
    "portfolio_returns": PORTFOLIO_RETURNS_SQL,
    "portfolio_equity": PORTFOLIO_EQUITY_SQL,
    "portfolio_backtest": PORTFOLIO_BACKTEST_SQL,
    "risk_ratios": RISK_RATIOS_SQL,
    "drawdown_stats": DRAWDOWN_STATS_SQL,
    "pnl_stats": PNL_STATS_SQL,
    "streaks": STREAKS_SQL,
    "symbol_breakdown": SYMBOL_BREAKDOWN_SQL,
    "rebalance_inputs": REBALANCE_INPUTS_SQL,
    "rebalance_plan": REBALANCE_PLAN_SQL,
    "order_tickets": ORDER_TICKETS_SQL,
    "new_tickets": NEW_TICKETS_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "decision_digest": DECISION_DIGEST_SQL,
    "drawdown_series": DRAWDOWN_SERIES_SQL,
    "order_history_export": ORDER_HISTORY_EXPORT_SQL,
    "regression_signal": REGRESSION_SIGNAL_SQL,
}
