"""The factor store after one update upon another. The bars of the small cases are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from alphaloom.operators.clean import clean_bars
from alphaloom.operators.factors import compute_factors
from alphaloom.plans import factor_store
from alphaloom.schemas import RAW_BARS
from tests.helpers import data_dir


def _rows(frame):
    return sorted((r[0], r[1], *(None if v is None else round(v, 7) for v in r[2:])) for r in frame.collect())


def _files(store):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{store}/factors") for f in names if f.endswith(".parquet")}


def test_updates_in_a_row_equal_a_full_recomputation(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_bars.parquet").cache()
    store = str(tmp_path / "store")
    loads = [dt.datetime(2022, 6, 1), dt.datetime(2022, 11, 1), dt.datetime(2023, 2, 1), dt.datetime(2030, 1, 1)]
    factor_store.build_factor_store(spark, raw.where(F.col("loaded_at") < loads[0]), store)
    for start, end in zip(loads, loads[1:]):
        load = raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        assert factor_store.update_factors(spark, store, load).count() > 0
        whole = _rows(compute_factors(clean_bars(raw.where(F.col("loaded_at") < end))))
        assert _rows(factor_store.read_factors(spark, store)) == whole
    before = _files(store)
    assert factor_store.update_factors(spark, store, load).count() == 0
    assert _files(store) == before and _rows(factor_store.read_factors(spark, store)) == whole


def _bar(symbol, day, close, loaded):
    return (symbol, day.strftime("%Y%m%d"), "1", "1", "1", close, "10", "5", f"x{loaded}.csv", dt.datetime(2022, 1, loaded))


def test_rare_trading_removed_bars_and_untouched_months(spark, tmp_path):
    store = str(tmp_path / "store")
    weekly = [dt.date(2017, 1, 2) + dt.timedelta(weeks=i) for i in range(200)]
    rows = [_bar("rare", d, str(10 + i % 7), 1) for i, d in enumerate(weekly)] + [_bar("once", dt.date(2017, 3, 1), "5", 1)]
    every = spark.createDataFrame(rows, RAW_BARS)
    factor_store.build_factor_store(spark, every, store)
    loads = [[_bar("rare", dt.date(2020, 12, 1), "12.5", 2)], [_bar("once", dt.date(2017, 3, 1), None, 3)],
             [_bar("rare", weekly[150], "99", 4)], [("bad", "20210230", *["1"] * 6, "x", dt.datetime(2022, 1, 5))]]
    for rows, changes in zip(loads, [{"added": 1}, {"removed": 1}, {"changed": 21}, {}]):
        load, before = spark.createDataFrame(rows, RAW_BARS), _files(store)
        every = every.unionByName(load)
        got = factor_store.update_factors(spark, store, load).groupBy("change").count()
        assert {r["change"]: r["count"] for r in got.collect()} == changes
        assert _rows(factor_store.read_factors(spark, store)) == _rows(compute_factors(clean_bars(every)))
        assert len(before & _files(store)) >= len(before) - sum(changes.values())
