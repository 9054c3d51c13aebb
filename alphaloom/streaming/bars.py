"""Streaming jobs on daily bars: extract ingestion and live factor updates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from alphaloom.functions import parse_compact_date
from alphaloom.schemas import FACTOR_NAMES, FACTORS
from alphaloom.sources.stages import path_exists
from alphaloom.shipping import ship_by_value


def start_extract_ingest(spark: SparkSession, extracts: DataFrame, store_dir: str, quarantine_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert each batch of landed extract rows into the bar store; set bad-date rows aside.

    ``extracts`` is a file stream of raw bar text.  The store holds the kept
    versions and the clean table (see :mod:`alphaloom.plans.stores`); the
    merge is idempotent, so a replayed batch changes nothing, and the
    checkpoint makes a restarted job skip files already ingested.
    """
    from alphaloom.plans.stores import build_bar_store, upsert_job

    trigger = trigger or {"availableNow": True}

    def ingest(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(parse_compact_date("trade_date").isNull())
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        if path_exists(spark, f"{store_dir}/clean_bars/_SUCCESS"):
            upsert_job(spark, store_dir, batch)
        else:
            build_bar_store(spark, batch, store_dir)

    return (extracts.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


ship_by_value(__name__)

HISTORY = 60  # rows of history any factor needs

_STATE = T.StructType([T.StructField("closes", T.ArrayType(T.DoubleType())),
                       T.StructField("seen", T.LongType())])


def _factor_rows(closes: np.ndarray, first_new: int, truncated: bool) -> dict:
    """Factor values for positions ``first_new..`` of ``closes`` (same rules as the batch job)."""
    n = len(closes)
    out = {k: [] for k in FACTOR_NAMES}
    diff = np.empty(n)
    diff[0] = np.nan if truncated else 0.0
    diff[1:] = closes[1:] - closes[:-1]
    gain = np.where(np.isnan(diff), np.nan, np.maximum(diff, 0.0))
    loss = np.where(np.isnan(diff), np.nan, np.maximum(-diff, 0.0))
    for i in range(first_new, n):
        c = closes[i]
        c20 = closes[i - 20] if i >= 20 else np.nan
        c60 = closes[i - 60] if i >= 60 else np.nan
        out["ret_1m"].append((c - c20) / c20 if i >= 20 and c20 != 0 else None)
        out["ret_3m"].append((c - c60) / c60 if i >= 60 and c60 != 0 else None)
        prev = closes[max(0, i - 20):i]
        out["vol_20"].append(float(np.std(prev, ddof=1)) if len(prev) >= 2 else None)
        if i == 0:
            out["rsi"].append(None)
        else:
            g = gain[max(0, i - 14):i].sum() / 14.0
            lo = loss[max(0, i - 14):i].sum() / 14.0
            if lo == 0:
                out["rsi"].append(100.0 if g > 0 else None)
            else:
                out["rsi"].append(100.0 - 100.0 / (1.0 + g / lo))
        out["roe_ttm"].append(0.12)
        out["ep"].append(0.5 / c if c != 0 else None)
    return out


def _update_symbol(key, batches, state):
    (symbol,) = key
    new = pd.concat(list(batches)).sort_values("trade_date", kind="mergesort")
    if state.exists:
        closes_state, seen = state.get
        history = list(closes_state)
    else:
        history, seen = [], 0
    closes = np.array(history + new["close"].astype("float64").tolist(), dtype="float64")
    truncated = seen > len(history)
    values = _factor_rows(closes, len(history), truncated)
    total = seen + len(new)
    state.update((closes[-HISTORY:].tolist(), int(total)))
    out = pd.DataFrame({"symbol": symbol, "trade_date": new["trade_date"].to_numpy(), **values})
    yield out[["symbol", "trade_date", *FACTOR_NAMES]]


def live_factor_stream(bars: DataFrame) -> DataFrame:
    """Factor rows of arriving clean bars, computed from per-symbol state of the last 60 closes.

    Each bar's row is emitted once, when the bar arrives; bars of a symbol
    must arrive in date order (as a daily feed does).
    """
    return bars.select("symbol", "trade_date", "close").groupBy("symbol").applyInPandasWithState(
        _update_symbol, FACTORS, _STATE, "append", GroupStateTimeout.NoTimeout)


def start_live_factors(bars: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (live_factor_stream(bars).writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger).start())


