"""Derived-table jobs: order levels, price tracker, arbitrage and the daily refresh."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import arbitrage as arb
from marketlens.operators import books as bk
from marketlens.operators import normalize as nz
from marketlens.plans import common as C
from marketlens.plans.ingest import store_books, store_markets, store_spot
from marketlens.schemas import (ARBITRAGE_COLUMNS, BOOK_COLUMNS, BOOK_KEY, MARKET_COLUMNS,
                                MARKET_KEY, ORDER_LEVEL_COLUMNS, PRICE_TRACKER_COLUMNS, SPOT_KEY)
from marketlens.sources.store import PARTITION_COLUMN, TableStore, assert_unique_key

STORED_TABLES = ("markets_raw", "books_raw", "spot_raw", "markets", "books", "spot",
                 "order_levels", "price_tracker", "arbitrage")


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date("retrieve_time"))


def _quotes_by_time(markets: DataFrame, books: DataFrame) -> DataFrame:
    """Quotes in order of time: those of one date lie together, and those of a question and run in one partition."""
    return bk.token_run_quotes(markets, books).repartitionByRange("retrieve_time", "question_id")


def derived_tables(markets: DataFrame, books: DataFrame, quotes: DataFrame) -> dict[str, DataFrame]:
    """The three derived tables of one markets and books state, grouped by date and ready to store.

    ``quotes`` are those of that state, by time.  Books move to their date before they
    are unnested, because each level repeats the text of its market.
    """
    listed = _dated(bk.listed_books(markets, books)).hint("rebalance", PARTITION_COLUMN)
    return {
        "order_levels": _dated(bk.unnest_levels(listed)),
        "price_tracker": _dated(bk.price_tracker(quotes)),
        "arbitrage": _dated(arb.build_arbitrage(arb.best_asks(quotes))),
    }


def _store_one(spark: SparkSession, landing_dir: str, name: str, columns: list[str]) -> DataFrame:
    store = C.warehouse(spark, landing_dir)
    markets, books = C.catalogue(spark, landing_dir), C.books(spark, landing_dir)
    df = derived_tables(markets, books, _quotes_by_time(markets, books))[name]
    return store.replace(name, df, PARTITION_COLUMN, grouped=True).select(*columns)


def build_order_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Books joined to market tokens and unnested to price levels; replaces ``order_levels``."""
    return _store_one(spark, landing_dir, "order_levels", ORDER_LEVEL_COLUMNS)


def build_price_tracker(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Best bid/ask, spread, mid and depth per token and run; replaces ``price_tracker``."""
    return _store_one(spark, landing_dir, "price_tracker", PRICE_TRACKER_COLUMNS)


def build_arbitrage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Two-outcome arbitrage flags per question and run; replaces ``arbitrage``."""
    return _store_one(spark, landing_dir, "arbitrage", ARBITRAGE_COLUMNS)


def outcome_sets(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arb.outcome_sets(C.quotes(spark, landing_dir))


def best_asks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return C.best_asks(spark, landing_dir)


def latest_snapshot_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order levels of the newest run in the whole table.

    The newest run is found on the per-run quotes, and only its books are unnested.
    """
    markets, books = C.catalogue(spark, landing_dir), C.recent_books(spark, landing_dir, runs=1)
    newest = bk.token_run_quotes(markets, books).select(F.max("retrieve_time")).scalar()
    latest_books = books.where(F.timestamp_seconds("retrieve_time") == newest)
    return bk.order_levels(markets, latest_books)


def book_time_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bk.book_time_series(C.books(spark, landing_dir))


def refresh(store: TableStore, entries: DataFrame, snapshots: DataFrame, depth: DataFrame) -> None:
    """Loads one set of landed payloads into all nine stored tables.

    The raw and typed tables are upserted on their keys; the derived tables are
    rebuilt from the stored state when that has changed, because an upsert can move
    a book between snapshots and a market update restates its whole history.
    Rerunning with the same landings writes nothing.
    """
    store_markets(store, nz.type_markets(nz.storable_entries(entries)))
    store_books(store, nz.newest_books(snapshots, by_time=True))
    store_spot(store, nz.spot_batch(depth, by_time=True))
    for name, key in (("markets", MARKET_KEY), ("markets_raw", MARKET_KEY),
                      ("books", BOOK_KEY), ("books_raw", ["token_id", "timestamp_unix", "side"]),
                      ("spot", SPOT_KEY), ("spot_raw", SPOT_KEY)):
        assert_unique_key(store.read(name), key, name)
    state = f"markets {store.last('markets')[0]}, books {store.last('books')[0]}"
    names = ("order_levels", "price_tracker", "arbitrage")
    if all(store.last(name)[1] == state for name in names):
        return
    markets, books = store.read("markets").select(*MARKET_COLUMNS), store.read("books").select(*BOOK_COLUMNS)
    quotes = _quotes_by_time(markets, books).persist(StorageLevel.DISK_ONLY)  # two tables are built from them
    tables = derived_tables(markets, books, quotes)
    store.commit({name: store.stage(name, tables[name], PARTITION_COLUMN, built_from=state, grouped=True)
                  for name in names})
    quotes.unpersist()


def table_counts(store: TableStore) -> DataFrame:
    counts = [store.read(name).select(F.lit(name).alias("table"),
                                      F.count(F.lit(1)).alias("row_count"))
              for name in STORED_TABLES]
    return reduce(DataFrame.unionByName, counts)


def daily_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole refresh from landed payloads to the nine stored tables, with row counts."""
    store = C.warehouse(spark, landing_dir)
    refresh(store, C.entries(spark, landing_dir), C.snapshots(spark, landing_dir),
            C.depth(spark, landing_dir))
    return table_counts(store)
