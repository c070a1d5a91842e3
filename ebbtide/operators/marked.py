"""Profit from order fills: realised against the average cost, unrealised at the latest close.

The average cost depends on the order of the fills, so it is no running sum. But whatever the cost before a day was, the day
changes it in a straight line: cost after = keep * cost before + add, and the same holds for the profit the day realises. So
each pair's fills are first folded day by day into these four numbers, by many tasks even for a very busy pair, and
then its days, at most one a calendar day, are folded in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import market_date, no_nan
from ebbtide.operators.orders import signed_fill
from ebbtide.session import checkpoint_root

MARKED_FIELDS = ("account_id", "symbol", "created_at", "filled_at", "side", "filled_qty", "filled_avg_price")
PAIR = ("account_id", "symbol")


def _apply_fill(day: Column, fill: Column) -> Column:
    """The day's state after one more fill.

    A fill against the holding closes what it can, at its price; one that passes zero then opens the rest at that price. Any
    other fill moves the average cost towards its price.
    """
    held, change, price = day["held"], fill["change"], fill["price"]
    after = held + change
    against = F.signum(held) * F.signum(change) < 0
    passes = against & (F.abs(change) > F.abs(held))
    closed = F.when(passes, held).when(against, -change).otherwise(0).cast("double")
    keep = F.when(passes | (after == 0), 0.0).when(against, day["keep"]).otherwise(day["keep"] * held / after)
    add = (F.when(after == 0, 0.0).when(passes, price).when(against, day["add"])
           .otherwise((day["add"] * held + price * change) / after))
    return F.struct(after.alias("held"), keep.alias("keep"), add.alias("add"),
                    (day["gain"] + closed * (price - day["add"])).alias("gain"),
                    (day["gain_by_cost"] - closed * day["keep"]).alias("gain_by_cost"))


def daily_costs(history: DataFrame) -> DataFrame:
    """Per account, symbol and New York date with fills: holding, average cost and realised profit of all fills to date.

    history is the order history with ``MARKED_FIELDS``. Orders without a filled quantity or price do not count. Fills apply by
    fill time (creation time if unknown), then id, starting flat. The average cost of no holding is 0.
    """
    at = F.coalesce("filled_at", "created_at")
    fills = (history.where((F.col("filled_qty") > 0) & no_nan("filled_avg_price").isNotNull())
             .select(*PAIR, market_date(at).alias("day"),
                     F.struct(at.alias("at"), "id", signed_fill().alias("change"),
                              F.col("filled_avg_price").alias("price")).alias("fill")))
    days = fills.groupBy(*PAIR, "day").agg(F.array_sort(F.collect_list("fill")).alias("fills"),
                                           F.sum("fill.change").alias("change"))
    before = F.sum("change").over(Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    flat = F.struct(F.coalesce("before", F.lit(0)).cast("long").alias("held"), F.lit(1.0).alias("keep"), F.lit(0.0).alias("add"),
                    F.lit(0.0).alias("gain"), F.lit(0.0).alias("gain_by_cost"))
    folded = (days.withColumn("before", before)
              .select(*PAIR, F.struct("day", F.aggregate("fills", flat, _apply_fill).alias("moves")).alias("day")))

    def apply_day(done: Column, day: Column) -> Column:
        last, moves = done["last"], day["moves"]
        now = F.struct(day["day"].alias("day"), moves["held"].alias("held"),
                       (moves["keep"] * last["cost"] + moves["add"]).alias("cost"),
                       (last["realized"] + moves["gain"] + moves["gain_by_cost"] * last["cost"]).alias("realized"))
        return F.struct(now.alias("last"), F.array_append(done["days"], now).alias("days"))

    state = "struct<day: date, held: bigint, cost: double, realized: double>"
    start = F.struct(F.struct(F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("held"), F.lit(0.0).alias("cost"),
                              F.lit(0.0).alias("realized")).alias("last"),
                     F.array().cast(f"array<{state}>").alias("days"))
    series = folded.groupBy(*PAIR).agg(F.array_sort(F.collect_list("day")).alias("days"))
    return series.select(*PAIR, F.inline(F.aggregate("days", start, apply_day, lambda done: done["days"])))


def session_marks(clean_bars: DataFrame, last_day: Column) -> DataFrame:
    """Per symbol and calendar date from its first close to ``last_day``: the latest close to date."""
    closes = clean_bars.where(F.col("close").isNotNull()).select("symbol", "et_date", "close")
    until = F.coalesce(F.date_sub(F.lead("et_date").over(Window.partitionBy("symbol").orderBy("et_date")), 1), last_day)
    return (closes.withColumn("until", until).where(F.col("until") >= F.col("et_date"))
            .select("symbol", F.explode(F.sequence("et_date", "until")).alias("et_date"), F.col("close").alias("mark")))


def marked_pnl(history: DataFrame, clean_bars: DataFrame, market_calendar: DataFrame) -> DataFrame:
    """Per account and open session since its first fill: realised, unrealised and total profit, and open positions.

    Open positions are marked at the symbol's latest close to date, or at cost while it has none.
    """
    # One row per calendar day: fixed size, safe to broadcast.
    sessions = F.broadcast(market_calendar.where("is_open").select("et_date"))
    last_day = market_calendar.agg(F.max("et_date")).scalar()
    # Read three times below: stored once, so that the order history is merged once.
    checkpoint_root(history.sparkSession)
    costs = daily_costs(history).checkpoint()

    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy(*PAIR).orderBy("day")), 1), last_day)
    held = (costs.withColumn("until", until).where((F.col("held") != 0) & (F.col("until") >= F.col("day")))
            .select(*PAIR, "held", "cost", F.explode(F.sequence("day", "until")).alias("et_date")).join(sessions, "et_date"))
    mark = F.coalesce("mark", "cost")
    open_pl = (held.join(session_marks(clean_bars, last_day), ["symbol", "et_date"], "left")
               .groupBy("account_id", "et_date")
               .agg(F.sum(F.col("held") * (mark - F.col("cost"))).alias("unrealized"), F.count(F.lit(1)).alias("n_open")))

    earned = F.col("realized") - F.coalesce(F.lag("realized").over(Window.partitionBy(*PAIR).orderBy("day")), F.lit(0.0))
    gains = costs.select("account_id", F.col("day").alias("et_date"), earned.alias("earned")).groupBy("account_id", "et_date").agg(
        F.sum("earned").alias("earned"))
    first = gains.groupBy("account_id").agg(F.min("et_date").alias("first")).where(F.col("first") <= last_day)
    open_days = (first.select("account_id", F.explode(F.sequence("first", last_day)).alias("et_date")).join(sessions, "et_date")
                 .withColumn("session", F.lit(True)))
    to_date = Window.partitionBy("account_id").orderBy("et_date")
    realized = (open_days.join(gains, ["account_id", "et_date"], "full_outer")
                .withColumn("realized_pl", F.coalesce(F.sum("earned").over(to_date), F.lit(0.0))).where("session"))
    unrealized = F.coalesce("unrealized", F.lit(0.0))
    return realized.join(open_pl, ["account_id", "et_date"], "left").select(
        "account_id", "et_date", "realized_pl", unrealized.alias("unrealized_pl"),
        (F.col("realized_pl") + unrealized).alias("total_pl"), F.coalesce("n_open", F.lit(0)).cast("long").alias("n_open"))
