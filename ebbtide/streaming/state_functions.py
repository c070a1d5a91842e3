"""Per-key state functions of the streaming jobs, run in Python workers.

This module imports only the standard library, pandas and PySpark types, so it
can be shipped to workers by value.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

SIGNAL_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("prev_date", DateType()),
    StructField("prev_prev_date", DateType()), StructField("prev_prev_close", DoubleType()),
    StructField("prev_close", DoubleType()), StructField("log_return_lag_1", DoubleType()),
    StructField("signal", IntegerType()),
])


def signal_updates(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a symbol's new bar versions into its state and emit the signal rows they change.

    State maps each session date to its best (ts, seq, close); a version wins
    when its (ts, seq) is greater. The rows whose bar, or whose previous bar,
    changed are emitted again.
    """
    (symbol,) = key
    bars: dict[str, list] = json.loads(state.get[0]) if state.exists else {}
    changed: set[str] = set()
    for pdf in pdfs:
        for day, ts, seq, close in zip(pdf["et_date"], pdf["ts_us"], pdf["seq"], pdf["close"]):
            d = day.isoformat()
            c = None if close is None or (isinstance(close, float) and math.isnan(close)) else float(close)
            best = bars.get(d)
            if best is None or (int(ts), int(seq)) > (best[0], best[1]):
                bars[d] = [int(ts), int(seq), c]
                changed.add(d)
    state.update((json.dumps(bars),))
    if not changed:
        return
    days = sorted(bars)
    out = []
    for i in range(1, len(days)):
        prev_prev, prev = days[i - 1], days[i]
        if prev in changed or prev_prev in changed:
            c0, c1 = bars[prev_prev][2], bars[prev][2]
            lr = math.log(c1 / c0) if c0 is not None and c1 is not None and c0 > 0 and c1 > 0 else None
            out.append((symbol, pd.Timestamp(prev).date(), pd.Timestamp(prev_prev).date(), c0, c1, lr,
                        -1 if lr is not None and lr > 0 else 1))
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in SIGNAL_SCHEMA.fields])
