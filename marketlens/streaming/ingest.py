"""Streaming upserts of the markets, books and spot tables and of derived state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import arbitrage as arb
from marketlens.operators import books as bk
from marketlens.operators import normalize as nz
from marketlens.operators import reconcile as rc
from marketlens.operators import sentiment as se
from marketlens.plans.ingest import dated_books, dated_spot, store_books, store_markets, store_spot
from marketlens.schemas import BOOK_COLUMNS, BOOK_KEY, LANDING, SPOT_COLUMNS, SPOT_KEY
from marketlens.sources.landing import market_entries
from marketlens.sources.store import PARTITION_COLUMN, Staged, TableStore, date_folder, date_folders, newer_rows

Handler = Callable[[DataFrame, int], None]
Derivation = Callable[[DataFrame], DataFrame]  # quotes of listed tokens to the rows of a kept table


def landing_source(landing_dir: str, name: str) -> str:
    """Path pattern of one landing table, whether it is a single file or a folder of parts."""
    return f"{landing_dir.rstrip('/')}/{name}.parque[t]"


def run_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
               handler: Handler, max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived under ``source`` since the last run, then stop.

    ``trigger(availableNow)`` drains the backlog in micro-batches and keeps the
    offsets in ``checkpoint``, so the next run starts where this one ended.
    """
    reader = spark.readStream.schema(LANDING[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def markets_handler(store: TableStore) -> Handler:
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = nz.type_markets(nz.storable_entries(market_entries(batch)))
        store_markets(store, typed, batch_id)
    return handle


def books_handler(store: TableStore) -> Handler:
    def handle(batch: DataFrame, batch_id: int) -> None:
        store_books(store, nz.newest_books(batch, by_time=True), batch_id)
    return handle


def spot_handler(store: TableStore) -> Handler:
    def handle(batch: DataFrame, batch_id: int) -> None:
        store_spot(store, nz.spot_batch(batch, by_time=True), batch_id)
    return handle


def _replace_groups(store: TableStore, name: str, fresh: DataFrame, groups: DataFrame, time_col: str) -> Staged:
    """Stages new rows for some groups of a table partitioned by the date of ``time_col``.

    ``groups`` holds the keys of every group to replace, ``time_col`` among them;
    groups without fresh rows vanish.  Only the dates of the groups are written.
    """
    groups = groups.withColumn(PARTITION_COLUMN, F.to_date(time_col))
    rows = fresh.withColumn(PARTITION_COLUMN, F.to_date(time_col))
    old = store.read_or_none(name)
    if old is None:
        return store.stage(name, rows, PARTITION_COLUMN)
    folders = date_folders(groups)
    kept = old.where(date_folder().isin(folders)).join(groups, groups.columns, "left_anti")
    return store.stage(name, kept.unionByName(rows), PARTITION_COLUMN, folders)


def _replace_runs(store: TableStore, name: str, derive: Derivation, listed: DataFrame, books: DataFrame,
                  tokens: DataFrame) -> Staged:
    """Stages ``name`` with every run of every question renewed that ``tokens`` touches.

    ``tokens`` holds ``question_id, retrieve_time``.  All tokens of a question are
    read again, because its outcome set depends on them together.
    """
    runs = tokens.distinct().persist(StorageLevel.DISK_ONLY)
    span = runs.agg(F.min("retrieve_time"), F.max("retrieve_time")).first()
    wanted = runs.join(listed.select("question_id", "token_id"), "question_id").select("token_id", "retrieve_time")
    # The bounds reach the scan, which skips files of other times.
    touched = books.where(F.col("retrieve_time").between(*span)) \
        .join(wanted.distinct(), ["token_id", "retrieve_time"], "left_semi")
    times = runs.select("question_id", F.timestamp_seconds("retrieve_time").alias("retrieve_time"))
    # A token can be listed by several questions; only the touched ones are renewed.
    quotes = bk.listed_run_quotes(listed, touched).join(times, ["question_id", "retrieve_time"], "left_semi")
    staged = _replace_groups(store, name, derive(quotes), times, "retrieve_time")
    runs.unpersist()
    return staged


def follow_catalogue(store: TableStore, name: str, derive: Derivation, markets: DataFrame) -> None:
    """Brings ``name`` up to the current catalogue, with or without new books.

    ``listed_tokens`` keeps the tokens and market attributes that the table was
    derived with.  Questions whose tokens or attributes differ now, newly listed
    ones included, are derived again from all their stored books.
    """
    now, old = bk.listed_tokens(markets), store.read_or_none("listed_tokens")
    if old is None:
        store.commit({"listed_tokens": store.stage("listed_tokens", now)})
        return
    now = now.persist(StorageLevel.DISK_ONLY)
    changed = now.subtract(old).unionByName(old.subtract(now)).select("question_id").distinct() \
        .persist(StorageLevel.DISK_ONLY)
    if not changed.isEmpty():
        staged = {"listed_tokens": store.stage("listed_tokens", now)}
        books = store.read_or_none("books")
        if books is not None:
            tokens = now.unionByName(old).join(changed, "question_id", "left_semi").select("question_id", "token_id")
            runs = books.select("token_id", "retrieve_time").distinct().join(tokens.distinct(), "token_id") \
                .select("question_id", "retrieve_time")
            if not runs.isEmpty():
                staged[name] = _replace_runs(store, name, derive, now, books.select(*BOOK_COLUMNS), runs)
        store.commit(staged)
    changed.unpersist()
    now.unpersist()


def derived_handler(store: TableStore, name: str, derive: Derivation) -> Handler:
    """Keeps ``books`` and a table derived from their quotes current, committed together.

    Only the runs of questions whose books changed are derived again: those of the
    batch's newer books, and those that lose a book because it moved to another run.
    The catalogue is the one :func:`follow_catalogue` stored.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = store.read_or_none("books")
        news = newer_rows(current, dated_books(nz.newest_books(batch)), BOOK_KEY, nz.book_version()) \
            .persist(StorageLevel.DISK_ONLY)
        merged = store.merge("books", news, BOOK_KEY, nz.book_version(), PARTITION_COLUMN)
        if merged:
            staged = {"books": merged}
            runs, books = news.select("token_id", "retrieve_time"), store.read_staged("books", merged)
            if current is not None:
                moved = current.join(news.select(*BOOK_KEY), BOOK_KEY, "left_semi")
                runs = runs.unionByName(moved.select("token_id", "retrieve_time"))
                books = current.where(~date_folder().isin(merged.replaced)).unionByName(books)
            listed = store.read("listed_tokens")
            questions = runs.distinct().join(listed.select("question_id", "token_id"), "token_id") \
                .select("question_id", "retrieve_time")
            staged[name] = _replace_runs(store, name, derive, listed, books.select(*BOOK_COLUMNS), questions)
            store.commit(staged, batch_id)
        news.unpersist()
    return handle


ALERT_COLUMNS = ["question_id", "market_id", "retrieve_time", "profit_pct"]


def arbitrage_alerts(quotes: DataFrame) -> DataFrame:
    """One alert per question and run that is an arbitrage."""
    return (arb.build_arbitrage(arb.best_asks(quotes)).where(F.col("is_arbitrage") == 1)
            .select("question_id", "market_id", "retrieve_time", arb.profit_pct().alias("profit_pct")))


OUTAGE_COLUMNS = ["token_id", "last_book", "next_book", "hours", "failed_runs"]
BUCKETS = 64  # folders over which tokens are dealt


def outages_handler(store: TableStore) -> Handler:
    """Keeps ``book_requests`` and the ``book_outages`` between them current, committed together.

    A late book can remove, shorten or split an outage, so those of all tokens in
    the touched buckets are derived again, from two narrow columns per request.
    """
    bucket = F.pmod(F.xxhash64("token_id"), F.lit(BUCKETS)).cast("int")
    key, answered = ["token_id", "retrieve_time"], F.col("answered")

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = rc.requests(batch).withColumn("bucket", bucket)
        news = newer_rows(store.read_or_none("book_requests"), asked, key, answered).persist(StorageLevel.DISK_ONLY)
        merged = store.merge("book_requests", news, key, answered, "bucket")
        if merged:
            outages = rc.book_outages(store.read_staged("book_requests", merged)).withColumn("bucket", bucket)
            staged = store.stage("book_outages", outages, "bucket", None if merged.whole else merged.replaced)
            store.commit({"book_requests": merged, "book_outages": staged}, batch_id)
        news.unpersist()
    return handle


BAR_COLUMNS = ["currency_pair", "hour_start", "open", "high", "low", "close", "snapshots"]


def spot_hourly_handler(store: TableStore) -> Handler:
    """Keeps ``spot``, per-snapshot ``spot_mids`` and hourly ``spot_mid_bars`` current.

    Only snapshots touched by the batch get a new mid and only their hours are
    re-aggregated, so a snapshot that lands late still updates its own hour.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        news = newer_rows(store.read_or_none("spot"), dated_spot(nz.spot_batch(batch)), SPOT_KEY, nz.spot_version()) \
            .persist(StorageLevel.DISK_ONLY)
        merged = store.merge("spot", news, SPOT_KEY, nz.spot_version(), PARTITION_COLUMN)
        if merged:
            snaps = news.select("currency_pair", "retrieve_time").distinct()
            # A snapshot's levels share its date, so the written dates hold all of them.
            levels = store.read_staged("spot", merged).select(*SPOT_COLUMNS)
            fresh_mids = se.spot_mid_prices(levels.join(snaps, ["currency_pair", "retrieve_time"], "left_semi"))
            times = snaps.select("currency_pair", F.timestamp_seconds("retrieve_time").alias("orderbook_ts"))
            mids = _replace_groups(store, "spot_mids", fresh_mids, times, "orderbook_ts")
            hours = times.select("currency_pair", F.date_trunc("hour", "orderbook_ts").alias("hour_start")).distinct()
            in_hours = (store.read_staged("spot_mids", mids).withColumn("hour_start", F.date_trunc("hour", "orderbook_ts"))
                        .join(hours, ["currency_pair", "hour_start"], "left_semi"))
            bars = _replace_groups(store, "spot_mid_bars", hourly_spot_bars(in_hours).select(*BAR_COLUMNS), hours,
                                   "hour_start")
            store.commit({"spot": merged, "spot_mids": mids, "spot_mid_bars": bars}, batch_id)
        news.unpersist()
    return handle


def hourly_spot_bars(mids: DataFrame) -> DataFrame:
    """Open, high, low, close and count of non-NULL spot mids per pair and UTC hour."""
    rows = mids.where(F.col("price").isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", "orderbook_ts"))
    return (rows.groupBy("currency_pair", "hour_start")
            .agg(F.min_by("price", "orderbook_ts").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "orderbook_ts").alias("close"),
                 F.count(F.lit(1)).alias("snapshots")))
