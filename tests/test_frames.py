"""General helpers: projection, filters, stacking, SQL views, return attachment."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.operators import frames
from alphaloom.operators import metrics
from alphaloom.operators import portfolio
from alphaloom.sources.sql import query

D0 = dt.date(2021, 1, 4)


def _bars(spark):
    rows = [("A", D0, 10.0), ("A", D0 + dt.timedelta(1), 20.0), ("A", D0 + dt.timedelta(2), 10.0),
            ("B", D0, 10.0), ("B", D0 + dt.timedelta(1), 11.0), ("C", D0, None)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_projection_and_filters(spark):
    bars = _bars(spark)
    schema = T.StructType([T.StructField("close", T.StringType()), T.StructField("symbol", T.StringType())])
    assert frames.conform(bars, schema).columns == ["close", "symbol"]
    assert frames.between_dates(bars, D0 + dt.timedelta(1), None).count() == 3
    assert frames.drop_missing(bars).count() == 5
    universe = spark.createDataFrame([("A",), ("A",), ("Z",)], "ts_code string")  # repeated code on purpose
    assert frames.in_universe(bars, universe).count() == 3
    stacked = frames.union_bars(bars, bars.drop("close"))
    assert stacked.count() == 12 and stacked.where("close IS NULL").count() == 7
    assert frames.latest_date(bars).first()[0] == D0 + dt.timedelta(2)
    ch = [r[0] for r in bars.where("symbol = 'A'").select(frames.change("close")).orderBy(F.col("close")).collect()]
    assert sorted(x for x in ch if x is not None) == [-10.0, 10.0]


def test_attach_returns_both_delays(spark):
    bars = _bars(spark)
    held = spark.createDataFrame([(D0 + dt.timedelta(1), "A"), (D0 + dt.timedelta(1), "B")],
                                 "trade_date date, symbol string")
    same = {r.symbol: r.ret for r in frames.attach_returns(held, bars, 0).collect()}
    assert same["A"] == 1.0 and abs(same["B"] - 0.1) < 1e-12
    nxt = {r.symbol: r.earned for r in frames.attach_returns(held, bars, 1).collect()}
    assert nxt == {"A": -0.5, "B": 0.0}


def test_sql_view_query(spark):
    series = spark.createDataFrame([(D0, 0.1), (D0 + dt.timedelta(1), -0.05)], "trade_date date, port_ret double")
    nav = portfolio.nav_compound(series)
    got = query(spark, "SELECT max(port_nav) AS m FROM nav_curve", nav_curve=nav).first().m
    assert abs(got - metrics.sql_metrics(nav).first().max_nav) < 1e-12


def test_short_list(spark):
    rows = [(D0, f"S{i}", float(i), i) for i in range(1, 15)] + [(D0 - dt.timedelta(1), "X", 1.0, 1)]
    held = spark.createDataFrame(rows, "trade_date date, symbol string, total_score double, rank int")
    top = frames.short_list(held, 10).collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and all(r.trade_date == D0 for r in top)
