"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Vendor daily bars as delivered: every price field is text.
RAW_BARS = T.StructType(
    [T.StructField(name, T.StringType()) for name in
     ("ts_code", "trade_date", "open", "high", "low", "close", "vol", "amount", "extract")]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

RAW_BAR_COLUMNS = [f.name for f in RAW_BARS.fields]

# Columns of the vendor's CSV layout (no bookkeeping columns).
VENDOR_BAR_COLUMNS = ["ts_code", "trade_date", "open", "high", "low", "close", "vol", "amount"]

PRICE_COLUMNS = ["open", "high", "low", "close", "vol", "amount"]

CLEAN_BARS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField("row_num", T.IntegerType())]
)

CLEAN_BAR_COLUMNS = [f.name for f in CLEAN_BARS.fields]

FACTOR_NAMES = ["ret_1m", "vol_20", "ret_3m", "rsi", "roe_ttm", "ep"]

FACTORS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in FACTOR_NAMES]
)

HOLDINGS = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("total_score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

NAV_CURVE = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("port_ret", T.DoubleType()),
    T.StructField("port_nav", T.DoubleType()),
])

TICKS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("ts_code", T.StringType()),
    T.StructField("trade_ts", T.TimestampNTZType()),
    T.StructField("recv_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("cond", T.StringType()),
])

NAV_EXPORT_LINES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
