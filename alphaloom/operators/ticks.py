"""Trade prints → clean trades, intraday bars and order-flow measures.

Ticks are the largest table and one symbol may hold a large share of
them, so every operator here aggregates on keys that include a time bucket
(symbol and minute, or symbol and day).  Spark aggregates each task's rows
map-side before the shuffle, so a busy symbol is spread over its many
buckets and no task receives more than one row per bucket per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions import safe_ratio

TICK_COLUMNS = ["trade_id", "symbol", "trade_ts", "recv_ts", "price", "size", "side", "venue", "cond"]


ALL_FIELDS = ("trade_ts", "price", "size", "side", "venue", "cond")


def first_deliveries(ticks: DataFrame, fields=ALL_FIELDS) -> DataFrame:
    """One row per ``trade_id``: its earliest delivery, with ``recv_ts``, ``symbol`` and ``fields``.

    The minimum of a struct led by ``recv_ts`` is a map-side combinable
    aggregate, so redelivered copies collapse before the shuffle.  Only the
    requested fields travel through it (price and size are always kept for
    validation), so the scan reads no more columns than the report needs.
    """
    rest = ["ts_code"] + [c for c in ALL_FIELDS if c in set(fields) | {"price", "size"}]
    first = ticks.groupBy("trade_id").agg(F.min(F.struct("recv_ts", *rest)).alias("_d"))
    return first.select("trade_id", F.col("_d.ts_code").alias("symbol"), "_d.recv_ts",
                        *[F.col(f"_d.{c}").alias(c) for c in rest[1:]])


def _invalid_reason():
    price = F.col("price")
    return (F.when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price"))
            .when(F.col("size").isNull() | (F.col("size") <= 0), F.lit("bad_size")))


def clean_ticks(ticks: DataFrame, fields=ALL_FIELDS) -> DataFrame:
    """Valid trades, first delivery kept: price a positive number (not NaN), size positive.

    ``fields`` limits the trade fields carried along (all by default).
    """
    out = first_deliveries(ticks, fields).where(_invalid_reason().isNull())
    return out.select(*[c for c in TICK_COLUMNS if c in out.columns])


def judged_trades(ticks: DataFrame) -> DataFrame:
    """Every trade by its first delivery, with ``valid`` and, if not, the ``reason``: ``bad_price`` or ``bad_size``."""
    judged = first_deliveries(ticks).withColumn("reason", _invalid_reason())
    return judged.select(*TICK_COLUMNS, "reason", F.col("reason").isNull().alias("valid"))


def _ohlc_aggs(price: str = "price", size: str = "size"):
    order_first = F.struct("trade_ts", "trade_id")
    return [
        F.min_by(price, order_first).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order_first).alias("close"),
        F.sum(size).alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum(F.col(price) * F.col(size)).alias("_value"),
    ]


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per symbol with trade count and VWAP.

    Open is the earliest trade (ties: smallest ``trade_id``), close the
    latest (ties: largest ``trade_id``).
    """
    minute = F.date_trunc("minute", "trade_ts").cast("timestamp_ntz")
    agg = trades.groupBy("symbol", minute.alias("minute")).agg(*_ohlc_aggs())
    return agg.select("symbol", "minute", "open", "high", "low", "close",
                      F.col("volume").cast("bigint"), F.col("n_trades").cast("bigint"),
                      safe_ratio(F.col("_value"), F.col("volume")).alias("vwap"))


def daily_bars(trades: DataFrame) -> DataFrame:
    """Daily bars from trades in the clean bar layout, plus ``n_trades``.

    ``amount`` is traded value in thousands; ``row_num`` numbers each
    symbol's days (a window over the small daily table).
    """
    agg = trades.groupBy("symbol", F.to_date("trade_ts").alias("trade_date")).agg(*_ohlc_aggs())
    bars = agg.select("symbol", "trade_date", "open", "high", "low", "close",
                      F.col("volume").cast("double").alias("vol"),
                      (F.col("_value") / F.lit(1000.0)).alias("amount"),
                      F.col("n_trades").cast("bigint"))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return bars.withColumn("row_num", F.row_number().over(w).cast("int"))


def intraday_vwap(trades: DataFrame) -> DataFrame:
    """Daily VWAP overall and for the continuous session, and the auction share of volume."""
    value = F.col("price") * F.col("size")
    cont = F.col("cond").isNull()
    auction = F.col("cond").isin("O", "C")
    agg = trades.groupBy("symbol", F.to_date("trade_ts").alias("trade_date")).agg(
        F.sum(value).alias("_v"), F.sum("size").alias("_s"),
        F.sum(F.when(cont, value)).alias("_cv"), F.sum(F.when(cont, F.col("size"))).alias("_cs"),
        F.sum(F.when(auction, F.col("size"))).alias("_as"))
    return agg.select("symbol", "trade_date",
                      safe_ratio(F.col("_v"), F.col("_s")).alias("vwap_all"),
                      safe_ratio(F.col("_cv"), F.col("_cs")).alias("vwap_continuous"),
                      safe_ratio(F.coalesce(F.col("_as"), F.lit(0)).cast("double"), F.col("_s"))
                      .alias("auction_share"))


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Daily realized volatility from one-minute closes of the continuous session.

    Minute closes are a grouped aggregate; log returns between consecutive
    traded minutes of one symbol and day are a window over that much
    smaller table.
    """
    cont = trades.where(F.col("cond").isNull())
    minute = F.date_trunc("minute", "trade_ts").cast("timestamp_ntz")
    closes = cont.groupBy("symbol", F.to_date("trade_ts").alias("trade_date"), minute.alias("minute")).agg(
        F.max_by("price", F.struct("trade_ts", "trade_id")).alias("close"))
    w = Window.partitionBy("symbol", "trade_date").orderBy("minute")
    r = F.ln(safe_ratio(F.col("close"), F.lag("close").over(w)))
    rets = closes.withColumn("r", r)
    agg = rets.groupBy("symbol", "trade_date").agg(
        F.count("r").alias("n_returns"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("rv"))
    return agg.select("symbol", "trade_date", F.col("n_returns").cast("bigint"),
                      F.when(F.col("n_returns") > 0, F.col("rv")).alias("rv"))


def trade_imbalance(trades: DataFrame) -> DataFrame:
    """Daily aggressor-side volume imbalance ``(buy - sell) / (buy + sell)`` per symbol."""
    size = F.col("size")
    agg = trades.groupBy("symbol", F.to_date("trade_ts").alias("trade_date")).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "B", size)), F.lit(0)).cast("bigint").alias("buy_size"),
        F.coalesce(F.sum(F.when(F.col("side") == "S", size)), F.lit(0)).cast("bigint").alias("sell_size"),
        F.count(F.when(F.col("side").isNull(), 1)).cast("bigint").alias("n_unsigned"))
    b, s = F.col("buy_size"), F.col("sell_size")
    return agg.select("*", safe_ratio((b - s).cast("double"), (b + s).cast("double")).alias("imbalance"))


def most_traded(trades: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` symbols by traded value on each day (ties by symbol)."""
    per = trades.groupBy(F.to_date("trade_ts").alias("trade_date"), "symbol").agg(
        F.sum(F.col("price") * F.col("size")).alias("value"), F.count(F.lit(1)).cast("bigint").alias("n_trades"))
    w = Window.partitionBy("trade_date").orderBy(F.col("value").desc(), F.col("symbol"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    return ranked.select("trade_date", F.col("rank").cast("int"), "symbol", "value", "n_trades")


def approx_daily_distinct(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact row count and HyperLogLog++ estimates of distinct trades and symbols."""
    agg = ticks.groupBy(F.to_date("trade_ts").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_id", rsd).alias("approx_trades"),
        F.approx_count_distinct("ts_code", rsd).alias("approx_symbols"))
    return agg.select("trade_date", F.col("rows").cast("bigint"), F.col("approx_trades").cast("bigint"),
                      F.col("approx_symbols").cast("bigint"))


def reconcile_bars(tick_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Compare trade-built daily bars with vendor bars on the days the trades cover.

    The covered days are a distinct list of dates (bounded by the calendar)
    broadcast into a semi join on the vendor side; the two sides then meet
    in a full outer join on (symbol, date).
    """
    days = tick_bars.select("trade_date").distinct()
    vendor = vendor_bars.join(F.broadcast(days), "trade_date", "left_semi").select(
        "symbol", "trade_date", F.col("close").alias("vendor_close"), F.col("vol").alias("vendor_vol"),
        F.lit(True).alias("_v"))
    ticks = tick_bars.select("symbol", "trade_date", F.col("close").alias("tick_close"),
                             F.col("vol").alias("tick_vol"), F.lit(True).alias("_t"))
    j = vendor.join(ticks, ["symbol", "trade_date"], "full")
    status = (F.when(F.col("_v").isNotNull() & F.col("_t").isNotNull(), F.lit("both"))
              .when(F.col("_v").isNotNull(), F.lit("vendor_only")).otherwise(F.lit("ticks_only")))
    return j.select("symbol", "trade_date", status.alias("status"), "vendor_close", "tick_close",
                    (safe_ratio(F.col("tick_close"), F.col("vendor_close")) - F.lit(1.0)).alias("close_diff"),
                    "vendor_vol", "tick_vol",
                    safe_ratio(F.col("tick_vol"), F.col("vendor_vol")).alias("vol_ratio"))
