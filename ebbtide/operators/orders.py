"""Broker order history: merging fetches, recent and open orders, fills, ledger and exports.

The broker is polled in pages, so the same order appears once per fetch that
saw it. ``order_history`` keeps one typed row per order id, from its latest
fetch; the other operators read that history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import enum_text, is_open_status, market_date, quantity, utc_text
from ebbtide.operators.sequence import chunked_row_number, chunked_running_sum

HISTORY_COLUMNS = ["id", "account_id", "created_at", "submitted_at", "filled_at", "symbol", "side", "qty",
                   "filled_qty", "time_in_force", "type", "status", "limit_price", "filled_avg_price",
                   "client_order_id", "last_fetched_at", "n_fetches"]

_VALUE_COLUMNS = [c for c in HISTORY_COLUMNS if c not in ("id", "last_fetched_at", "n_fetches")]

# Columns of the order export, in file order.
EXPORT_COLUMNS = ["created_at", "submitted_at", "filled_at", "symbol", "side", "qty", "filled_qty",
                  "time_in_force", "type", "status", "limit_price", "filled_avg_price",
                  "client_order_id", "id"]


# Typed schema of the order export files.
EXPORT_SCHEMA = ("created_at timestamp, submitted_at timestamp, filled_at timestamp, symbol string, side string, "
                 "qty long, filled_qty long, time_in_force string, type string, status string, "
                 "limit_price double, filled_avg_price double, client_order_id string, id string")


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Enum spellings lower-cased after the last '.', and a missing filled quantity as 0."""
    for c in ("side", "status", "time_in_force", "type"):
        if c in orders.columns:
            orders = orders.withColumn(c, enum_text(c))
    if "filled_qty" in orders.columns:
        orders = orders.withColumn("filled_qty", F.coalesce(F.col("filled_qty"), F.lit(0).cast("long")))
    return orders


# Fields each order query needs from the history; carrying only these keeps the scan narrow.
LEDGER_FIELDS = ("account_id", "symbol", "created_at", "status", "side", "filled_qty")
OPEN_ORDER_FIELDS = ("account_id", "created_at", "symbol", "side", "qty", "filled_qty", "time_in_force", "status",
                     "client_order_id")
RECENT_ORDER_FIELDS = ("account_id", "created_at", "symbol", "side", "qty", "filled_qty", "status",
                       "filled_avg_price")
FILL_FIELDS = ("account_id", "symbol", "created_at", "side", "filled_qty", "filled_avg_price", "time_in_force")
OUTCOME_FIELDS = ("account_id", "symbol", "client_order_id", "status", "qty", "filled_qty")


def order_history(broker_orders: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per order id, with the values of its latest fetch and the number of fetches.

    One aggregation keyed by id, with a map-side partial step; exact repeats
    and older fetches never win. The same aggregation runs on a stream.
    ``fields`` limits the carried values (default: all), so a query that
    needs a few fields reads only those columns.
    """
    values = list(fields) if fields is not None else _VALUE_COLUMNS
    latest = broker_orders.groupBy("id").agg(
        F.max_by(F.struct(*values), F.col("fetched_at")).alias("v"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.size(F.collect_set("fetched_at")).cast("long").alias("n_fetches"),
    )
    flat = latest.select("id", *[F.col(f"v.{c}").alias(c) for c in values], "last_fetched_at", "n_fetches")
    out = normalize_orders(flat)
    return out.select(*HISTORY_COLUMNS) if fields is None else out


def open_order_history(broker_orders: DataFrame, fields: tuple[str, ...] = OPEN_ORDER_FIELDS) -> DataFrame:
    """The merged history of orders that may still be open.

    An order is open when its latest fetch is, so some fetch of it shows an
    open status: only those ids' fetches are merged (a semi-join before the
    shuffle), which keeps the merge proportional to the open orders rather
    than the whole history. Callers still test the merged status.
    """
    candidates = broker_orders.filter(is_open_status(enum_text("status"))).select("id").distinct()
    return order_history(broker_orders.join(candidates, "id", "left_semi"), fields)


def on_universe(orders: DataFrame, universe: DataFrame) -> DataFrame:
    """Orders whose symbol is in the account's configured universe (repeated rows count once)."""
    return orders.join(universe.select("account_id", "symbol").distinct(), ["account_id", "symbol"], "left_semi")


def _newest_k_oldest_first(orders: DataFrame, k: int) -> DataFrame:
    """Each account's ``k`` newest orders (ties by id descending), ranked from 1 oldest first.

    ``row_number() <= k`` becomes a window group limit, which also trims each
    partition before the shuffle, so a busy account never ships all its orders.
    """
    newest = Window.partitionBy("account_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    kept = orders.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= k)
    oldest = Window.partitionBy("account_id").orderBy(F.col("created_at"), F.col("id"))
    return kept.withColumn("rank", F.row_number().over(oldest)).drop("_rn")


def recent_orders(history: DataFrame, universe: DataFrame, as_of: dt.datetime, k: int = 50) -> DataFrame:
    """Per account, its newest orders on configured symbols in the seven days up to ``as_of``."""
    end = F.lit(as_of).cast("timestamp")
    window = history.filter((F.col("created_at") > end - F.expr("INTERVAL 7 DAYS"))
                            & (F.col("created_at") <= end))
    return (_newest_k_oldest_first(on_universe(window, universe), k)
            .select("account_id", "rank", "id", "created_at", "symbol", "side", "qty", "filled_qty",
                    "status", "filled_avg_price"))


def open_orders(history: DataFrame, universe: DataFrame, k: int = 50) -> DataFrame:
    """Per account, up to ``k`` open orders on configured symbols (the newest), oldest first."""
    live = history.filter(is_open_status("status"))
    return (_newest_k_oldest_first(on_universe(live, universe), k)
            .select("account_id", "rank", "id", "created_at", "symbol", "side", "qty", "filled_qty",
                    "time_in_force", "status", "client_order_id"))


def signed_fill(side: str = "side", filled: str = "filled_qty") -> Column:
    q = F.coalesce(F.col(filled), F.lit(0).cast("long"))
    return F.when(F.col(side) == "buy", q).otherwise(-q)


def position_ledger(history: DataFrame) -> DataFrame:
    """Running holding per (account, symbol) from fills, whatever the order's final status.

    The running sum is computed per day chunk with day offsets (see
    ``ebbtide.operators.sequence``), so a very active pair is spread over tasks.
    """
    fills = history.select("account_id", "symbol", "id", "created_at", "status",
                           signed_fill().alias("signed_fill"))
    ledger = chunked_running_sum(fills, ["account_id", "symbol"], F.to_date("created_at"),
                                 [F.col("created_at"), F.col("id")], F.col("signed_fill"), "holding_after")
    return ledger.select("account_id", "symbol", "id", "created_at", "status", "signed_fill",
                         F.col("holding_after").cast("long").alias("holding_after"))


def broker_quantity(holdings: DataFrame) -> DataFrame:
    """Reported holding per (account, symbol): truncated, negative for shorts; available as absolute.

    A short is recognised by side ``short`` or an enum spelling ending in
    ``.SHORT`` (any case). A missing available quantity means all of it.
    """
    qty = F.abs(quantity("qty"))
    short = enum_text("side") == "short"
    return holdings.select(
        "account_id", "symbol",
        F.when(short, -qty).otherwise(qty).alias("current_qty"),
        F.coalesce(F.abs(quantity("qty_available")), qty).alias("qty_available"))


def position_reconciliation(history: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per (account, symbol): holding implied by the fills vs the broker's reported holding."""
    ledger = history.groupBy("account_id", "symbol").agg(F.sum(signed_fill()).alias("ledger_qty"))
    broker = broker_quantity(holdings).select("account_id", "symbol", F.col("current_qty").alias("broker_qty"))
    both = ledger.join(broker, ["account_id", "symbol"], "full_outer")
    lq = F.coalesce(F.col("ledger_qty"), F.lit(0)).cast("long")
    bq = F.coalesce(F.col("broker_qty"), F.lit(0)).cast("long")
    return both.select("account_id", "symbol", lq.alias("ledger_qty"), bq.alias("broker_qty"),
                       (bq - lq).alias("diff"), (bq == lq).alias("matches"))


def moc_fill_vs_close(history: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Per filled market-on-close order: average fill price against the session's closing price."""
    fills = (history.filter((F.col("time_in_force") == "cls") & (F.col("filled_qty") > 0))
             .withColumn("et_date", market_date("created_at")))
    closes = clean_bars.select("symbol", "et_date", "close")
    gap = F.col("filled_avg_price") / F.col("close") - 1
    return (fills.join(closes, ["symbol", "et_date"], "left")
            .select("id", "account_id", "symbol", "et_date", "side", "filled_qty", "filled_avg_price", "close",
                    gap.alias("price_gap"),
                    F.when(F.col("side") == "buy", gap).otherwise(-gap).alias("signed_gap")))


def strategy_order_outcomes(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per strategy order: session, symbol and action read from its client id, and how it filled.

    Strategy ids read ``<prefix>-<yyyy-MM-dd>-<symbol>-<action>``; orders whose
    id starts with the prefix but does not read that way are left out.
    """
    prefix = F.concat(F.col("order_prefix"), F.lit("-"))
    joined = history.join(accounts.select("account_id", "order_prefix"), "account_id")
    own = joined.filter(F.col("client_order_id").startswith(prefix))
    rest = F.substring(F.col("client_order_id"), F.length(prefix) + 1, 1 << 20)
    parsed = own.select(
        "*",
        F.substring(rest, 1, 10).alias("_day"),
        F.substring(rest, 11, 1).alias("_sep"),
        F.substring(rest, 12, 1 << 20).alias("_tail"),
    )
    action = F.substring_index(F.col("_tail"), "-", -1)
    symbol = F.expr("substring(_tail, 1, length(_tail) - length(substring_index(_tail, '-', -1)) - 1)")
    good = (F.col("_sep") == "-") & F.col("_tail").contains("-") & (F.length(action) > 0) & (F.length(symbol) > 0)
    checked = (parsed.filter(good)
               .withColumn("session_date", F.try_to_timestamp(F.col("_day"), F.lit("yyyy-MM-dd")).cast("date"))
               .filter(F.col("session_date").isNotNull()
                       & (F.date_format("session_date", "yyyy-MM-dd") == F.col("_day"))))
    filled = F.coalesce(F.col("filled_qty"), F.lit(0))
    outcome = (F.when(filled == F.col("qty"), F.lit("filled"))
               .when((filled > 0) & (filled < F.col("qty")), F.lit("partial"))
               .otherwise(F.lit("unfilled")))
    return checked.select("id", "account_id", "session_date", symbol.alias("parsed_symbol"),
                          action.alias("action"), (symbol == F.col("symbol")).alias("symbol_matches"),
                          "status", "qty", filled.cast("long").alias("filled_qty"), outcome.alias("outcome"))


def _csv_field(value: Column) -> Column:
    """Quote a field that holds a comma, a quote or a line break; quotes are doubled."""
    text = F.coalesce(value, F.lit(""))
    needs = text.contains(",") | text.contains('"') | text.contains("\n") | text.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def price_text(x: str | Column) -> Column:
    """Shortest decimal that reads back to the same double, without exponent; whole numbers plain; NULL or 0 gives ''.

    Exact for amounts from 1e-20 to 1e38.
    """
    v = F.col(x) if isinstance(x, str) else x
    # A cast to decimal keeps the digits of the double's shortest text if the scale has room for them.
    text = (F.when(F.abs(v) < 1, v.try_cast("decimal(38,37)").cast("string"))
            .when(F.abs(v) < 1e19, v.try_cast("decimal(38,18)").cast("string"))
            .otherwise(v.try_cast("decimal(38,0)").cast("string")))
    return F.when(v != 0, F.regexp_replace(text, r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")).otherwise("")


def export_lines(history: DataFrame, universe: DataFrame, report_date: dt.date) -> DataFrame:
    """The order export as lines: header (line 0) and one line per order by created_at then id.

    Line numbers come from a chunked row number (per account and day), so a
    busy account's export is numbered by many tasks.
    """
    orders = on_universe(history, universe)
    fields = [
        utc_text("created_at"), utc_text("submitted_at"), utc_text("filled_at"),
        F.col("symbol"), F.col("side"), F.col("qty").cast("string"),
        F.when(F.col("filled_qty") != 0, F.col("filled_qty").cast("string")),
        F.col("time_in_force"), F.col("type"), F.col("status"),
        price_text("limit_price"), price_text("filled_avg_price"),
        F.col("client_order_id"), F.col("id"),
    ]
    body = orders.select("account_id", "created_at", "id",
                         F.concat_ws(",", *[_csv_field(f) for f in fields]).alias("line"))
    numbered = chunked_row_number(body, ["account_id"], F.to_date("created_at"),
                                  [F.col("created_at"), F.col("id")], "line_no")
    header = (orders.select("account_id").distinct()
              .select("account_id", F.lit(0).cast("long").alias("line_no"),
                      F.lit(",".join(EXPORT_COLUMNS)).alias("line")))
    return (numbered.select("account_id", F.col("line_no").cast("long"), "line").unionByName(header)
            .select("account_id", F.lit(report_date).alias("report_date"), "line_no", "line"))
