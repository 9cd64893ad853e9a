"""From landed rows to the typed markets, books and spot tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import blank_to_null, join_token_field, price_key
from marketlens.functions.times import DIGITS, iso_to_epoch, strict_iso_timestamp
from marketlens.schemas import BOOK_KEY, MARKET_COLUMNS, SPOT_KEY
from marketlens.sources.landing import spot_levels
from marketlens.sources.store import upsert

TOKEN_FIELDS = ("outcome", "price", "token_id", "winner")
ENTRY_META = ("page_id", "fetched_at", "position", "landed_at")
MARKET_TEXT = ("question_id", "condition_id", "question", "description", "market_slug",
               "fpmm", "game_start_time", "icon", "image", "neg_risk_market_id",
               "neg_risk_request_id", "rewards")
# Bookkeeping columns kept on the stored markets table so later loads can order versions.
MARKET_ORDER_COLUMNS = ("src_fetched_at", "src_page_id", "src_position")


def token_text_columns(tokens: Column) -> list[Column]:
    """token_outcome, token_price, token_token_id and token_winner as joined text."""
    return [join_token_field(tokens, f).alias(f"token_{f}") for f in TOKEN_FIELDS]


def flatten_markets(entries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per catalogue entry with the token fields joined into text.

    Empty question text becomes NULL; ``extra`` entry columns are carried as given.
    """
    return entries.select(
        "page_id", "position", "question_id",
        blank_to_null(F.col("question")).alias("question"),
        *extra, *token_text_columns(F.col("tokens")))


def discover_market_columns(entries: DataFrame) -> DataFrame:
    """Sorted names of the entry fields (and ``token_<field>``) non-NULL somewhere.

    One distributed aggregation of presence flags, then an unpivot; the names
    come from the landed schema, so new catalogue fields show up by themselves.
    """
    fields = [c for c in entries.columns if c not in ENTRY_META]
    token_type = entries.schema["tokens"].dataType.elementType
    token_fields = [f.name for f in token_type.fields]
    flags = [F.max(F.col(c).isNotNull()).alias(c) for c in fields]
    def present(field: str):
        return lambda t: t[field].isNotNull()

    flags += [F.max(F.exists("tokens", present(f))).alias(f"token_{f}") for f in token_fields]
    names = fields + [f"token_{f}" for f in token_fields]
    present = entries.agg(*flags)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"),
                               F.col(f"`{n}`").alias("present")) for n in names])
    return (present.select(F.inline(pairs))
            .where(F.col("present")).select("column_name")
            .orderBy("column_name"))


def normalize_market_times(entries: DataFrame, granularity_s: int = 1) -> DataFrame:
    """Both ISO times of each entry as epoch seconds, NULL when unparsable."""
    return entries.select(
        "page_id", "position", "question_id",
        iso_to_epoch("accepting_order_timestamp", granularity_s).alias("accepting_order_timestamp"),
        iso_to_epoch("end_date_iso", granularity_s).alias("end_date_iso"))


def has_real_token(tokens: Column) -> Column:
    """Some token_id is not the empty string (a NULL id counts); NULL or empty arrays fail."""
    return F.coalesce(
        F.exists(tokens, lambda t: t["token_id"].isNull() | (t["token_id"] != "")),
        F.lit(False))


def filter_has_tokens(entries: DataFrame) -> DataFrame:
    return entries.where(has_real_token(F.col("tokens")))


def filter_unexpired(entries: DataFrame, as_of: int) -> DataFrame:
    """Entries whose end date is exactly ``YYYY-MM-DDTHH:MM:SSZ`` and not before ``as_of``."""
    return entries.where(strict_iso_timestamp("end_date_iso") >= F.timestamp_seconds(F.lit(as_of)))


def type_markets(entries: DataFrame) -> DataFrame:
    """Typed market columns from catalogue entries (one row per entry)."""
    text = {c: blank_to_null(F.col(c)).alias(c) for c in MARKET_TEXT}
    cols = {
        **text,
        **{f"token_{f}": blank_to_null(c).alias(f"token_{f}")
           for f, c in zip(TOKEN_FIELDS, token_text_columns(F.col("tokens")))},
        "accepting_order_timestamp": iso_to_epoch("accepting_order_timestamp")
        .alias("accepting_order_timestamp"),
        "end_date_iso": iso_to_epoch("end_date_iso").alias("end_date_iso"),
        "minimum_tick_size": F.col("minimum_tick_size").cast("float").alias("minimum_tick_size"),
    }
    present = set(entries.columns)
    needs = {f"token_{f}": "tokens" for f in TOKEN_FIELDS}
    out = [cols.get(c, F.col(c)) for c in MARKET_COLUMNS if needs.get(c, c) in present]
    order = [F.col("fetched_at").alias("src_fetched_at"), F.col("page_id").alias("src_page_id"),
             F.col("position").alias("src_position")]
    return entries.select(*out, *order)


def market_version() -> Column:
    """Greatest for the latest fetch, then the latest page, then the last place on the page."""
    return F.struct("src_fetched_at", "src_page_id", "src_position")


def storable_entries(entries: DataFrame) -> DataFrame:
    """Entries a load keeps: a strict end date not before the page's fetch, and a real token."""
    return (entries
            .where(strict_iso_timestamp("end_date_iso") >= F.col("fetched_at"))
            .where(has_real_token(F.col("tokens")))
            .where(blank_to_null(F.col("question_id")).isNotNull()))


def load_markets(entries: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Typed markets, one row per question_id: the entry of the latest fetch wins.

    ``current`` is the stored table to merge into; a late page never replaces a
    version from a later fetch.  Keeps the ``src_*`` ordering columns.
    """
    return merge_markets(current, type_markets(storable_entries(entries)))


def merge_markets(current: DataFrame | None, typed: DataFrame) -> DataFrame:
    """Keyed upsert of typed market rows on question_id, latest fetch winning."""
    return upsert(current, typed, ["question_id"], [market_version().desc()])


def _level_entries(levels: Column) -> Column:
    """Levels with a parsable price as ``(key, idx, value)``, sorted by key then list place.

    NULL for a NULL side.  Sorting puts repeats of one price next to each other
    with the later level last, so the dedup below is a neighbour comparison.
    """
    parsed = F.transform(levels, lambda l, i: F.struct(
        price_key(l["price"]).alias("key"), i.alias("idx"),
        l["size"].try_cast("double").alias("value")))
    return F.array_sort(F.filter(parsed, lambda e: e["key"].isNotNull()))


def _book_map(entries: Column) -> Column:
    """Price-to-size map of one side; a repeated price keeps the later level.

    ``entries`` must be a plain column reference to ``_level_entries`` output.
    """
    n = F.size(entries)
    last_of_price = F.filter(
        entries,
        lambda e, j: (j + 1 == n) | (F.element_at(entries, j + 2)["key"] != e["key"]))
    pairs = F.transform(last_of_price, lambda e: F.struct(e["key"].alias("key"),
                                                           e["value"].alias("value")))
    empty = F.create_map().cast("map<string,double>")
    return F.when(entries.isNull(), empty).otherwise(F.map_from_entries(pairs))


def _level_ms(levels: Column) -> Column:
    return F.transform(
        levels, lambda l: F.when(l["timestamp"].rlike(DIGITS),
                                 l["timestamp"].try_cast("decimal(20,0)")))


def book_seconds() -> Column:
    """Epoch seconds of a landed book: its earliest level time, else its own; NULL if it has neither."""
    empty_levels = F.array().cast("array<struct<price:string,size:string,timestamp:string>>")
    levels = F.concat(*[_level_ms(F.coalesce(F.col(side), empty_levels)) for side in ("bids", "asks")])
    book_ms = F.when(F.col("timestamp").rlike(DIGITS), F.col("timestamp").try_cast("decimal(20,0)"))
    return F.bround(F.coalesce(F.array_min(levels), book_ms) / F.lit(1000), 0).cast("bigint")


def books_since(snapshots: DataFrame, runs: int, tokens: DataFrame | None = None) -> DataFrame:
    """Landed books from the ``runs`` newest runs on in which some of ``tokens`` has orders
    (without ``tokens``: from which some book is stored).

    The newest times are read from their own column.  Only the rows of these runs are
    then looked at, because the greatest retrieve time wins each book key and older
    rows cannot change it; if too few runs qualify, more are looked at.  The time can
    turn out too early but never too late, and the filter on it reaches the scan.
    """
    def bare(side: str) -> Column:
        return ~F.coalesce(F.exists(side, lambda l: price_key(l["price"]).isNotNull()), F.lit(False))

    answered, latest = snapshots.where(F.col("status") == 200), F.col("retrieve_time").desc()
    sides = F.array(*[F.struct(F.lit(s).alias("side"), (F.lit(False) if tokens is None else bare(s)).alias("bare"))
                      for s in ("bids", "asks")])
    looked = runs + 1
    while True:
        times = [r[0] for r in answered.select("retrieve_time").distinct().orderBy(latest).limit(looked).collect()]
        if not times:
            return snapshots
        keys = (answered.where(F.col("retrieve_time") >= times[-1])
                .select("token_id", book_seconds().alias("timestamp_unix"), "retrieve_time", F.inline(sides))
                .where(F.col("timestamp_unix").isNotNull())
                .groupBy("token_id", "timestamp_unix", "side").agg(F.max(F.struct("retrieve_time", "bare")).alias("last"))
                .where(~F.col("last.bare")))
        if tokens is not None:
            keys = keys.join(tokens.select("token_id"), "token_id", "left_semi")
        found = [r[0] for r in keys.select("last.retrieve_time").distinct().orderBy(latest).limit(runs).collect()]
        if len(found) == runs:
            return snapshots.where(F.col("retrieve_time") >= found[-1])
        if len(times) < looked:
            return snapshots
        looked *= 4


def _timed_books(snapshots: DataFrame) -> DataFrame:
    """Successful responses that have a time, their levels as landed but without own times."""
    def priced(side: str) -> Column:
        return F.transform(side, lambda l: F.struct(l["price"].alias("price"), l["size"].alias("size"))).alias(side)

    return (snapshots.where(F.col("status") == 200)
            .select("token_id", F.col("market").alias("market_id"), "asset_id", book_seconds().alias("timestamp_unix"),
                    "retrieve_time", "hash", "landed_at", priced("bids"), priced("asks"))
            .where(F.col("timestamp_unix").isNotNull()))


def _sides_with_maps(timed: DataFrame) -> DataFrame:
    parsed = timed.select("*", _level_entries(F.col("bids")).alias("bid_entries"),
                          _level_entries(F.col("asks")).alias("ask_entries"))
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), _book_map(F.col("bid_entries")).alias("orderbook")),
        F.struct(F.lit("ask").alias("side"), _book_map(F.col("ask_entries")).alias("orderbook")))
    return parsed.select("token_id", "market_id", "asset_id", "timestamp_unix", "retrieve_time",
                         F.inline(sides), "hash", "landed_at")


def normalize_books(snapshots: DataFrame) -> DataFrame:
    """A bid row and an ask row with a price-to-size map for every successful response.

    ``timestamp_unix`` is the earliest level time of either side, else the book's
    time, from ms to s rounded half to even; rows with neither are dropped.
    """
    return _sides_with_maps(_timed_books(snapshots))


def newest_books(snapshots: DataFrame, by_time: bool = False) -> DataFrame:
    """:func:`normalize_books` of only those responses that can win their key (see :func:`book_version`).

    Price maps are built after the others have gone.  The rows stay dealt out by token,
    so neither an upsert on the book key nor a join with the catalogue moves them again.
    With ``by_time`` they are dealt out in order of time, so those of one date lie together.
    """
    timed = _timed_books(snapshots)
    timed = timed.repartitionByRange("timestamp_unix", "token_id") if by_time else timed.repartition("token_id")
    newest = Window.partitionBy("token_id", "timestamp_unix").orderBy(F.struct("retrieve_time", "landed_at", "hash").desc())
    ranked = timed.withColumn("_rank", F.rank().over(newest))
    return _sides_with_maps(ranked.where("_rank = 1").drop("_rank"))


def book_version() -> Column:
    """Greatest for the latest run, then the latest landing, then the greatest hash.

    Rows that still tie (one response landed twice with a field blanked) are
    settled deterministically: a known market and asset first, then the
    fuller book, so every run and every batch split picks the same row.
    """
    return F.struct("retrieve_time", "landed_at", "hash", "market_id", "asset_id", F.size("orderbook"),
                    F.map_entries("orderbook"))


def load_books(normalized: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Books keyed by (token_id, timestamp_unix, side): the greatest retrieve_time wins,
    then the latest landing, then the greatest hash.  Keeps ``landed_at``."""
    return upsert(current, normalized, BOOK_KEY, [book_version().desc()])


def spot_version() -> Column:
    """Greatest for the latest landing, then the greatest last_update_id, then the last list position."""
    return F.struct("landed_at", "last_update_id", "position")


def spot_batch(depth: DataFrame, by_time: bool = False) -> DataFrame:
    """Parsed spot levels with the pair trimmed and upper-cased; unparsable prices dropped.

    With ``by_time``, snapshots are dealt out in order of time before their levels are
    unnested: those of one date lie together, and an upsert does not move them again.
    """
    named = depth.withColumn("currency_pair", F.upper(F.trim("currency_pair")))
    if by_time:
        named = named.repartitionByRange("retrieve_time", "currency_pair")
    return spot_levels(named).where(F.col("price").isNotNull())


def load_spot(depth: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Spot levels keyed by (pair, retrieve_time, side, price): the latest landing wins,
    then the greatest last_update_id, then the later list position."""
    return upsert(current, spot_batch(depth), SPOT_KEY, [spot_version().desc()])


def type_books_raw(raw: DataFrame) -> DataFrame:
    """Typed books from the all-text ``books_raw`` table (``market`` becomes ``market_id``)."""
    return raw.select(
        "token_id", F.col("market").alias("market_id"), "asset_id",
        F.col("timestamp_unix").try_cast("bigint").alias("timestamp_unix"),
        F.col("retrieve_time").try_cast("bigint").alias("retrieve_time"), "side",
        F.from_json("orderbook", "map<string,double>").alias("orderbook"), "hash")


def type_spot_raw(raw: DataFrame) -> DataFrame:
    """Typed spot levels from the all-text ``spot_raw`` table."""
    return raw.select(
        "currency_pair", F.col("retrieve_time").try_cast("bigint").alias("retrieve_time"), "side",
        F.col("price").try_cast("double").alias("price"),
        F.col("volume").try_cast("double").alias("volume"))


def type_markets_raw(raw: DataFrame) -> DataFrame:
    """Typed markets from the all-text ``markets_raw`` table."""
    from marketlens.schemas import TOKEN

    casts = {
        **{c: F.col(c).try_cast("boolean") for c in (
            "accepting_orders", "active", "archived", "closed", "enable_order_book",
            "is_50_50_outcome", "neg_risk", "notifications_enabled")},
        "accepting_order_timestamp": F.col("accepting_order_timestamp").try_cast("bigint"),
        "end_date_iso": F.col("end_date_iso").try_cast("bigint"),
        **{c: F.col(c).try_cast("int") for c in (
            "maker_base_fee", "taker_base_fee", "minimum_order_size", "seconds_delay")},
        "minimum_tick_size": F.col("minimum_tick_size").try_cast("float"),
        "tags": F.from_json("tags", "array<string>"),
        "tokens": F.from_json("tokens", f"array<{TOKEN.simpleString()}>"),
    }
    return raw.select(*[casts.get(c, F.col(c)).alias(c) for c in MARKET_COLUMNS])


def normalize_tags(tags: Column) -> Column:
    """Tags given as text in either list form, ``['a', "it's"]`` or ``{"a",b}``, as an array.

    Quoted elements may hold any character, with a backslash before quotes and
    backslashes; an unquoted null is a NULL element.  Anything else is NULL and so
    matches no tag.
    """
    text = F.trim(tags)
    inner = F.regexp_extract(text, r"(?s)^.(.*).\z", 1)
    quoted = F.from_json(F.concat(F.lit("["), inner, F.lit("]")), "array<string>")
    bare = F.when(~inner.rlike("[\"'\\\\]"), F.transform(
        F.split(inner, ","), lambda x: F.when(F.lower(F.trim(x)) != "null", F.trim(x))))
    return (F.when(text.rlike(r"(?s)^\[.*\]\z"), quoted)
             .when(text.rlike(r"(?s)^\{.*\}\z"), F.coalesce(quoted, bare)))


def tags_as_text(tags: Column) -> tuple[Column, Column]:
    """Tags as a list literal and as an array literal in braces, both readable by ``normalize_tags``."""
    listed = F.to_json(tags)
    return listed, F.regexp_replace(listed, r"(?s)^\[(.*)\]\z", "{$1}")
