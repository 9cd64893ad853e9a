"""Ingestion jobs: landed payloads to flat rows, typed tables and their checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import AS_OF_DEFAULT, WATCHED_TAGS
from marketlens.functions.times import book_date
from marketlens.operators import audits as au
from marketlens.operators import books as bk
from marketlens.operators import catalog as cat
from marketlens.operators import normalize as nz
from marketlens.plans import common as C
from marketlens.schemas import (BOOK_COLUMNS, BOOK_KEY, MARKET_COLUMNS, MARKET_KEY, SPOT_COLUMNS,
                                SPOT_KEY)
from marketlens.sources import csv_stage
from marketlens.sources import landing as ld
from marketlens.sources.store import (PARTITION_COLUMN, Staged, TableStore, as_text, assert_unique_key,
                                      newer_rows)


def read_market_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every catalogue entry of every landed page, exactly as landed."""
    return ld.read_market_pages(C.pages(spark, landing_dir))


def read_book_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Successful book responses, exact repeats once."""
    return ld.read_book_snapshots(C.snapshots(spark, landing_dir))


def read_spot_depth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spot depth flattened to one row per level and side."""
    return ld.read_spot_depth(C.depth(spark, landing_dir))


def discover_market_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flat column names the catalogue really carries."""
    return nz.discover_market_columns(ld.read_landed_entries(spark, landing_dir))


def flatten_markets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalogue entries with token fields joined into text."""
    return nz.flatten_markets(C.entries(spark, landing_dir))


def normalize_market_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Both ISO times of each entry as epoch seconds."""
    return nz.normalize_market_times(C.entries(spark, landing_dir))


def normalize_books(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bid and ask rows with price-to-size maps, before the keyed load."""
    return nz.normalize_books(C.snapshots(spark, landing_dir))


def csv_stage_roundtrip(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stages flattened markets (with description) as CSV and reads them back as text."""
    flat = nz.flatten_markets(C.entries(spark, landing_dir), extra=("description",))
    flat = flat.select("page_id", "position", "question_id", "question", "description",
                       "token_outcome", "token_price", "token_token_id", "token_winner")
    path = f"{C.warehouse(spark, landing_dir).root}/stage/markets_csv"
    csv_stage.write_csv_stage(flat, path)
    return csv_stage.read_csv_stage(spark, path)


def market_key_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return au.market_key_violations(C.entries(spark, landing_dir))


def book_key_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return au.book_key_violations(nz.normalize_books(C.snapshots(spark, landing_dir)))


def spot_key_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return au.spot_key_violations(ld.read_spot_depth(au.contested_snapshots(C.depth(spark, landing_dir))))


def audit_bigint_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Largest value and 64-bit overflow flag of the integer-like landed columns."""
    return au.audit_bigint_range({
        "book_snapshots": (C.snapshots(spark, landing_dir), ["timestamp", "retrieve_time"]),
        "spot_depth": (C.depth(spark, landing_dir), ["retrieve_time", "last_update_id"]),
    })


def filter_unexpired(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT) -> DataFrame:
    return nz.filter_unexpired(C.entries(spark, landing_dir), as_of).select(
        "page_id", "position", "question_id")


def filter_has_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    return nz.filter_has_tokens(C.entries(spark, landing_dir)).select(
        "page_id", "position", "question_id")


def text_twin(store: TableStore, name: str, typed: Staged, columns: list[str], partition_by: str | None = None,
              renames: dict[str, str] | None = None) -> Staged:
    """Stages ``<name>_raw``: the same rows with every column as text, built from the staged files."""
    rows = store.read_staged(name, typed)
    kept = (partition_by,) if partition_by else ()
    return store.stage(f"{name}_raw", as_text(rows.select(*columns, *kept), renames, keep=kept), partition_by,
                       None if typed.whole else typed.replaced, grouped=True)


def upsert_table(store: TableStore, name: str, batch: DataFrame, keys: list[str], version: Column,
                 columns: list[str], partition_by: str | None = None, renames: dict[str, str] | None = None,
                 batch_id: int | None = None) -> None:
    """Upserts a batch into a typed table and its text twin; a batch without news writes nothing.

    A first batch is written as it lies, so rows of one date should lie together.
    """
    current = store.read_or_none(name)
    news = newer_rows(current, batch, keys, version)
    if current is not None:  # read several times below; a first load reads it once
        news = news.persist(StorageLevel.DISK_ONLY)
    typed = store.merge(name, news, keys, version, partition_by, grouped=True)
    if typed:
        store.commit({name: typed, f"{name}_raw": text_twin(store, name, typed, columns, partition_by, renames)},
                     batch_id)
    news.unpersist()


def store_markets(store: TableStore, batch: DataFrame, batch_id: int | None = None) -> None:
    """Upserts typed markets into ``markets`` and ``markets_raw``."""
    upsert_table(store, "markets", batch, MARKET_KEY, nz.market_version(), MARKET_COLUMNS, batch_id=batch_id)


def load_markets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed markets table, one row per question_id, stored with its raw text twin."""
    store = C.warehouse(spark, landing_dir)
    store_markets(store, nz.type_markets(nz.storable_entries(C.entries(spark, landing_dir))))
    out = store.read("markets")
    assert_unique_key(out, ["question_id"], "markets")
    return out.select(*MARKET_COLUMNS)


def dated_books(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn(PARTITION_COLUMN, book_date("timestamp_unix"))


def store_books(store: TableStore, normalized: DataFrame, batch_id: int | None = None) -> None:
    """Upserts normalised books into ``books`` and ``books_raw``, partitioned by book date."""
    upsert_table(store, "books", dated_books(normalized), BOOK_KEY, nz.book_version(), BOOK_COLUMNS, PARTITION_COLUMN,
                 {"market_id": "market"}, batch_id)


def load_books(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed books table keyed by (token_id, timestamp_unix, side)."""
    store = C.warehouse(spark, landing_dir)
    store_books(store, nz.newest_books(C.snapshots(spark, landing_dir), by_time=True))
    out = store.read("books")
    assert_unique_key(out, BOOK_KEY, "books")
    return out.select(*BOOK_COLUMNS)


def dated_spot(levels: DataFrame) -> DataFrame:
    return levels.withColumn(PARTITION_COLUMN, F.to_date(F.timestamp_seconds("retrieve_time")))


def store_spot(store: TableStore, batch: DataFrame, batch_id: int | None = None) -> None:
    """Upserts parsed spot levels into ``spot`` and ``spot_raw``, partitioned by date."""
    upsert_table(store, "spot", dated_spot(batch), SPOT_KEY, nz.spot_version(), SPOT_COLUMNS, PARTITION_COLUMN,
                 batch_id=batch_id)


def load_spot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed spot table keyed by (pair, snapshot time, side, price)."""
    store = C.warehouse(spark, landing_dir)
    store_spot(store, nz.spot_batch(C.depth(spark, landing_dir), by_time=True))
    out = store.read("spot")
    assert_unique_key(out, SPOT_KEY, "spot")
    return out.select(*SPOT_COLUMNS)


def normalize_tags(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each market's tags written as text in two notations and read back."""
    listed, braces = nz.tags_as_text(F.col("tags"))
    texts = C.catalogue(spark, landing_dir).select("question_id", listed.alias("list_text"), braces.alias("brace_text"))
    return texts.select("*", nz.normalize_tags(F.col("list_text")).alias("from_list"),
                        nz.normalize_tags(F.col("brace_text")).alias("from_braces"))


def market_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bk.market_tokens(C.catalogue(spark, landing_dir))


def tagged_open_markets(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cat.tagged_open_markets(C.catalogue(spark, landing_dir), WATCHED_TAGS).select(
        "question_id", "question")


def open_token_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cat.open_token_ids(cat.tagged_open_markets(C.catalogue(spark, landing_dir), WATCHED_TAGS))
