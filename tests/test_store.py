"""Stored tables: loads write only the dates they touch, and nothing when they bring no news."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import books as bk
from marketlens.operators import normalize as nz
from marketlens.plans.ingest import dated_books, dated_spot, store_books, store_markets
from marketlens.plans.tables import derived_tables, refresh
from marketlens.schemas import BOOK_KEY, SPOT_DEPTH, SPOT_KEY
from marketlens.sources.landing import market_entries
from marketlens.sources.store import TableStore, assert_unique_key, newer_rows
from tests.builders import book, books_df, market, pages_df, ts

DAY = 86_400
RUN = 1_795_000_000


def files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_load_writes_only_its_dates(spark, scratch):
    store = TableStore(spark, scratch)
    load = lambda rows: store_books(store, nz.normalize_books(books_df(spark, rows)))
    load([book("t1", RUN + i * DAY, bids=[("0.3", "5")]) for i in range(3)])
    before = files(scratch)
    load([book("t1", RUN + DAY, bids=[("0.4", "5")], landed=RUN + 2 * DAY), book("t2", RUN + DAY)])
    new = files(scratch) - before
    assert before <= files(scratch)
    assert {f.split("snapshot_date=")[1].split("/")[0] for f in new} == {"2026-11-19"}
    found = store.read("books").where("side = 'bid'")
    assert sorted((r.token_id, r.retrieve_time, tuple(r.orderbook)) for r in found.collect()) == [
        ("t1", RUN, ("0.3",)), ("t1", RUN + DAY, ("0.4",)), ("t1", RUN + 2 * DAY, ("0.3",)), ("t2", RUN + DAY, ())]
    assert store.read("books_raw").count() == store.read("books").count() == 8


def test_repeated_loads_write_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    pages = market_entries(pages_df(spark, [(1, RUN, [market("q1"), market("q2")])]))
    books = books_df(spark, [book("t1", RUN, asks=[("0.4", "1")]), book("t2", RUN + DAY, asks=[("0.4", "1")])])
    depth = spark.createDataFrame([], SPOT_DEPTH)
    refresh(store, pages, books, depth)
    before = files(scratch)
    refresh(store, pages, books, depth)
    assert files(scratch) == before
    assert store.read("order_levels").count() == 4  # both markets list both tokens


def test_an_empty_table_keeps_its_columns(spark, scratch):
    store = TableStore(spark, scratch)
    store_books(store, nz.normalize_books(books_df(spark, [])))
    assert store.read("books").isEmpty() and "snapshot_date" in store.read("books").columns
    assert not store.exists("markets")
    store_markets(store, nz.type_markets(market_entries(pages_df(spark, [(1, RUN, [market("q1")])]))))
    assert store.read("markets").select(F.col("question_id")).first()[0] == "q1"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_rows_move_once_before_they_are_stored(spark):
    books = dated_books(nz.newest_books(books_df(spark, [book("t1", RUN)]), by_time=True))
    spot = dated_spot(nz.spot_batch(spark.createDataFrame([], SPOT_DEPTH), by_time=True))
    for batch, key, version in ((books, BOOK_KEY, nz.book_version()), (spot, SPOT_KEY, nz.spot_version())):
        plan = plan_of(newer_rows(None, batch, key, version))
        assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1


def test_spot_levels_of_one_date_lie_together(spark):
    rows = [{"currency_pair": "BTCUSDC", "retrieve_time": RUN + i % 8 * DAY + i, "last_update_id": i, "landed_at": ts(RUN),
             "bids": [["5.0", "1.0"]], "asks": [["6.0", "1.0"]]} for i in range(400)]
    levels = dated_spot(nz.spot_batch(spark.createDataFrame(rows, SPOT_DEPTH).repartition(4), by_time=True))
    places = levels.groupBy(F.spark_partition_id().alias("at")).agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    spans = sorted((r.first, r.last) for r in places.collect())
    assert all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))


def test_books_move_to_their_date_before_they_are_unnested(spark):
    markets = nz.load_markets(market_entries(pages_df(spark, [(1, RUN, [market("q1")])])))
    books = nz.load_books(nz.newest_books(books_df(spark, [book("t1", RUN, asks=[("0.4", "1")])])))
    plan = plan_of(derived_tables(markets, books, bk.token_run_quotes(markets, books))["order_levels"])
    above, below = plan.split("REBALANCE_PARTITIONS_BY_COL")
    assert "explode(orderbook" in above and "explode(orderbook" not in below


def test_repeated_and_missing_keys_are_refused(spark):
    def rows(*keys):
        return spark.createDataFrame(keys, "a string, b double")
    assert_unique_key(rows(("x", 1.0), ("x", 2.0), ("y", 1.0)), ["a", "b"], "good")
    for bad in (rows(("x", 1.0), ("y", 1.0), ("x", 1.0)), rows(("x", 1.0), ("x", None))):
        with pytest.raises(ValueError, match="not unique"):
            assert_unique_key(bad, ["a", "b"], "bad")
