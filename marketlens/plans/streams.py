"""Streaming jobs over a landing folder: drain what has arrived, return the kept table.

Each job keeps its own warehouse and checkpoint under the shared folder, so a
second run resumes from the checkpoint and, with nothing new, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import books as bk
from marketlens.plans import common as C
from marketlens.schemas import BOOK_COLUMNS, MARKET_COLUMNS, PRICE_TRACKER_COLUMNS, SPOT_COLUMNS
from marketlens.sources.store import TableStore
from marketlens.streaming import ingest as st


def _stream_store(spark: SparkSession, landing_dir: str, job: str) -> tuple[TableStore, str]:
    base = C.warehouse(spark, landing_dir).root
    return TableStore(spark, f"{base}/streams/{job}"), f"{base}/streams/{job}/_progress"


def stream_markets(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store, ckpt = _stream_store(spark, landing_dir, "markets")
    st.run_stream(spark, st.landing_source(landing_dir, "market_pages"), "market_pages", ckpt,
                  st.markets_handler(store), max_files_per_trigger)
    return store.read("markets").select(*MARKET_COLUMNS)


def stream_books(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store, ckpt = _stream_store(spark, landing_dir, "books")
    st.run_stream(spark, st.landing_source(landing_dir, "book_snapshots"), "book_snapshots", ckpt,
                  st.books_handler(store), max_files_per_trigger)
    return store.read("books").select(*BOOK_COLUMNS)


def stream_spot(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store, ckpt = _stream_store(spark, landing_dir, "spot")
    st.run_stream(spark, st.landing_source(landing_dir, "spot_depth"), "spot_depth", ckpt,
                  st.spot_handler(store), max_files_per_trigger)
    return store.read("spot").select(*SPOT_COLUMNS)


def _derived_stream(spark: SparkSession, landing_dir: str, name: str, derive: st.Derivation,
                    max_files_per_trigger: int | None) -> DataFrame:
    """Follows the catalogue as landed now, then drains the books; returns the kept table."""
    store, ckpt = _stream_store(spark, landing_dir, name)
    st.follow_catalogue(store, name, derive, C.catalogue(spark, landing_dir))
    st.run_stream(spark, st.landing_source(landing_dir, "book_snapshots"), "book_snapshots", ckpt,
                  st.derived_handler(store, name, derive), max_files_per_trigger)
    return store.read(name)


def stream_price_tracker(spark: SparkSession, landing_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The price tracker, kept current from arriving books and catalogue changes."""
    return _derived_stream(spark, landing_dir, "price_tracker", bk.price_tracker, max_files_per_trigger) \
        .select(*PRICE_TRACKER_COLUMNS)


def stream_arbitrage_alerts(spark: SparkSession, landing_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per question and run that is an arbitrage; alerts that no longer hold are withdrawn."""
    return _derived_stream(spark, landing_dir, "arbitrage_alerts", st.arbitrage_alerts, max_files_per_trigger) \
        .select(*st.ALERT_COLUMNS)


def stream_book_outages(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every stretch of more than a day without a token's book; late books correct what was reported."""
    store, ckpt = _stream_store(spark, landing_dir, "book_outages")
    st.run_stream(spark, st.landing_source(landing_dir, "book_snapshots"), "book_snapshots", ckpt,
                  st.outages_handler(store), max_files_per_trigger)
    return store.read("book_outages").select(*st.OUTAGE_COLUMNS)


def spot_mid_hourly_stream(spark: SparkSession, landing_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    store, ckpt = _stream_store(spark, landing_dir, "spot_hourly")
    st.run_stream(spark, st.landing_source(landing_dir, "spot_depth"), "spot_depth", ckpt,
                  st.spot_hourly_handler(store), max_files_per_trigger)
    return store.read("spot_mid_bars").select(*st.BAR_COLUMNS)
