"""Shared building steps of the jobs: landing -> typed tables -> per-run quotes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import arbitrage as arb
from marketlens.operators import books as bk
from marketlens.operators import normalize as nz
from marketlens.schemas import BOOK_COLUMNS, MARKET_COLUMNS, SPOT_COLUMNS
from marketlens.sources.landing import market_entries, read_landing
from marketlens.sources.store import TableStore, default_root


def warehouse(spark: SparkSession, landing_dir: str) -> TableStore:
    """The table store of one landing folder, under the shared checkpoint folder."""
    tag = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, default_root(spark, f"warehouse-{tag}"))


def pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "market_pages")


def snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "book_snapshots")


def depth(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_landing(spark, landing_dir, "spot_depth")


# Catalogue fields the quote tables and reports read (the rest are never scanned there).
QUOTE_FIELDS = ("question_id", "question", "tags", "end_date_iso", "tokens", "accepting_orders",
                "neg_risk", "neg_risk_market_id")

# Catalogue fields that tell how a question ended.
RESULT_FIELDS = ("question_id", "end_date_iso", "tokens")


def entries(spark: SparkSession, landing_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    return market_entries(pages(spark, landing_dir), fields)


def markets_full(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed markets with their version-ordering columns."""
    return nz.load_markets(entries(spark, landing_dir))


def markets(spark: SparkSession, landing_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Typed markets; with ``fields`` only those catalogue fields are read and typed."""
    typed = nz.load_markets(entries(spark, landing_dir, fields))
    return typed.select(*[c for c in MARKET_COLUMNS if c in typed.columns])


def catalogue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed markets restricted to the fields the quote tables and reports use."""
    return markets(spark, landing_dir, QUOTE_FIELDS)


def books_full(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed books with ``landed_at`` kept for ordering later loads."""
    return nz.load_books(nz.newest_books(snapshots(spark, landing_dir)))


def books(spark: SparkSession, landing_dir: str) -> DataFrame:
    return books_full(spark, landing_dir).select(*BOOK_COLUMNS)


def spot_full(spark: SparkSession, landing_dir: str) -> DataFrame:
    return nz.load_spot(depth(spark, landing_dir))


def spot(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spot_full(spark, landing_dir).select(*SPOT_COLUMNS)


def recent_books(spark: SparkSession, landing_dir: str, runs: int, paired: bool = False) -> DataFrame:
    """Typed books of at least the newest ``runs`` runs with orders for listed tokens.

    With ``paired``, only markets of at most two tokens count: their runs always have
    a row in the arbitrage table.
    """
    listed = catalogue(spark, landing_dir)
    tokens = bk.listed_tokens(listed.where(F.size("tokens") <= 2) if paired else listed)
    landed = nz.books_since(snapshots(spark, landing_dir), runs, tokens)
    return nz.load_books(nz.newest_books(landed)).select(*BOOK_COLUMNS)


def quotes(spark: SparkSession, landing_dir: str, runs: int | None = None) -> DataFrame:
    """Per-token, per-run quotes joined to the catalogue (the price-tracker grain).

    With ``runs``, older runs than the newest so many may be left out.
    """
    stored = recent_books(spark, landing_dir, runs) if runs else books(spark, landing_dir)
    return bk.token_run_quotes(catalogue(spark, landing_dir), stored)


def price_tracker(spark: SparkSession, landing_dir: str, runs: int | None = None) -> DataFrame:
    return bk.price_tracker(quotes(spark, landing_dir, runs))


def best_asks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arb.best_asks(quotes(spark, landing_dir))


def arbitrage(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arb.build_arbitrage(best_asks(spark, landing_dir))


def newest_arbitrage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The arbitrage table from its newest run on, perhaps with some older ones."""
    stored = recent_books(spark, landing_dir, 1, paired=True)
    return arb.build_arbitrage(arb.best_asks(bk.token_run_quotes(catalogue(spark, landing_dir), stored)))


def order_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bk.order_levels(catalogue(spark, landing_dir), books(spark, landing_dir))
