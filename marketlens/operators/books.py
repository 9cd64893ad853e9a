"""Books joined to the catalogue: order levels, per-run quotes and the price tracker.

Every quote table here is grouped by keys that include the book's token, market,
asset and run.  All rows of such a group join the same catalogue tokens, so the
books are aggregated first (one partial aggregate per task, before the shuffle)
and only the small per-run summary is joined to the catalogue.  Only
``order_levels`` itself unnests books into one row per price level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.times import seconds_to_timestamp
from marketlens.schemas import ORDER_LEVEL_COLUMNS, PRICE_TRACKER_COLUMNS

RUN_KEY = ["token_id", "market_id", "asset_id", "retrieve_time"]
TRACKER_KEY = ["question_id", "question", "tags", "outcome", "winner", "token_id",
               "market_id", "asset_id", "retrieve_time"]


def market_tokens(markets: DataFrame) -> DataFrame:
    """One row per element of a market's tokens with its 1-based position, fields as given."""
    return markets.select(
        "question_id", F.posexplode("tokens").alias("pos", "t")).select(
        "question_id", (F.col("pos") + 1).cast("int").alias("position"),
        "t.token_id", "t.outcome", "t.price", "t.winner")


def first_places(tokens: str = "tokens") -> Column:
    """The market's tokens that have an id, each at its first place only."""
    return F.filter(
        tokens,
        lambda t, i: (t["token_id"].isNotNull() & (t["token_id"] != "")
                      & ~F.exists(F.slice(tokens, 1, i),
                                  lambda u: F.coalesce(u["token_id"] == t["token_id"],
                                                       F.lit(False)))))


def listed_tokens(markets: DataFrame) -> DataFrame:
    """Joinable tokens of each market with the market attributes the quote tables carry.

    A token_id listed twice in one market counts once (its first listing).
    """
    return markets.select(
        "question_id", "question", "tags",
        F.timestamp_seconds("end_date_iso").alias("market_end_date"),
        F.inline(F.transform(first_places(), lambda t: F.struct(
            t["token_id"].alias("token_id"), t["outcome"].alias("outcome"),
            t["winner"].alias("winner")))))


def _price_keys(orderbook: Column) -> Column:
    return F.transform(F.map_keys(orderbook), lambda k: k.cast("double"))


def _sum_values(orderbook: Column) -> Column:
    """Sum of the map's values, NULLs skipped (NULL when there are none)."""
    return F.aggregate(
        F.map_values(orderbook), F.lit(None).cast("double"),
        lambda acc, x: F.when(x.isNull(), acc).when(acc.isNull(), x).otherwise(acc + x))


def book_sides(books: DataFrame) -> DataFrame:
    """Per stored book side with levels: best price, share sum and level count."""
    side = F.lower("side")
    keys = _price_keys(F.col("orderbook"))
    return (books.where(F.size("orderbook") > 0)
            .select(*RUN_KEY, "timestamp_unix", "side",
                    F.when(side == "bid", F.array_max(keys)).alias("best_bid"),
                    F.when(side == "ask", F.array_min(keys)).alias("best_ask"),
                    F.when(side == "bid", _sum_values(F.col("orderbook"))).alias("bid_shares"),
                    F.when(side == "ask", _sum_values(F.col("orderbook"))).alias("ask_shares"),
                    F.size("orderbook").cast("bigint").alias("levels")))


def run_quotes(books: DataFrame) -> DataFrame:
    """Quotes per (token_id, market_id, asset_id, retrieve_time) over every book of that run."""
    return (book_sides(books).groupBy(*RUN_KEY)
            .agg(F.min("best_ask").alias("ask_price"),
                 F.max("best_bid").alias("bid_price"),
                 F.sum("bid_shares").alias("bid_shares"),
                 F.sum("ask_shares").alias("ask_shares"),
                 F.sum("levels").alias("levels")))


def token_run_quotes(markets: DataFrame, books: DataFrame) -> DataFrame:
    """Run quotes joined to listed tokens: the grain of the price tracker and best asks.

    Rows exist only where the order-levels table has at least one level.
    ``retrieve_time`` becomes a UTC timestamp.
    """
    return listed_run_quotes(listed_tokens(markets), books)


def listed_run_quotes(listed: DataFrame, books: DataFrame) -> DataFrame:
    """``token_run_quotes`` for tokens already taken from the catalogue by ``listed_tokens``."""
    return (run_quotes(books).join(listed, "token_id")
            .withColumn("retrieve_time", F.timestamp_seconds("retrieve_time")))


def price_tracker(quotes: DataFrame) -> DataFrame:
    """Best bid and ask, spread, mid and per-side depth per token and run.

    A missing side leaves its price and shares, the spread and the mid NULL.
    """
    return quotes.select(
        *TRACKER_KEY, "ask_price", "bid_price",
        (F.col("ask_price") - F.col("bid_price")).alias("market_spread"),
        "bid_shares", "ask_shares",
        ((F.col("ask_price") + F.col("bid_price")) / 2).alias("list_price"),
    ).select(*PRICE_TRACKER_COLUMNS)


def order_levels(markets: DataFrame, books: DataFrame) -> DataFrame:
    """One row per price level of every book of a listed token.

    Books are joined before they are unnested, so the join moves one row per
    book side rather than one per level.  Old snapshots carry the market's
    current attributes.
    """
    return unnest_levels(listed_books(markets, books))


def listed_books(markets: DataFrame, books: DataFrame) -> DataFrame:
    """Every book side with levels, joined to the markets that list its token."""
    sides = books.where(F.size("orderbook") > 0).select(
        "token_id", "market_id", "asset_id", "timestamp_unix", "retrieve_time", "side",
        "orderbook")
    joined = sides.join(listed_tokens(markets), "token_id")
    return joined.select(
        "question_id", "question", "tags", "outcome", "winner", "token_id", "market_id",
        "asset_id",
        seconds_to_timestamp("timestamp_unix").alias("orderbook_timestamp"),
        F.timestamp_seconds("retrieve_time").alias("retrieve_time"),
        "market_end_date", "side", "orderbook")


def unnest_levels(listed: DataFrame) -> DataFrame:
    """One row per price level of :func:`listed_books`."""
    return listed.select("*", F.explode("orderbook").alias("price_key", "shares")) \
        .withColumn("price", F.col("price_key").cast("double")).select(*ORDER_LEVEL_COLUMNS)


def book_time_series(books: DataFrame) -> DataFrame:
    """Best quotes and depth of every stored book, one row per (token_id, book time)."""
    keys = _price_keys(F.col("orderbook"))
    nonempty = F.size("orderbook") > 0
    per_side = books.select(
        "token_id", "timestamp_unix", "retrieve_time",
        F.when((F.col("side") == "bid") & nonempty, F.array_max(keys)).alias("best_bid"),
        F.when((F.col("side") == "ask") & nonempty, F.array_min(keys)).alias("best_ask"),
        F.when((F.col("side") == "bid") & nonempty, _sum_values(F.col("orderbook"))).alias("bid_shares"),
        F.when((F.col("side") == "ask") & nonempty, _sum_values(F.col("orderbook"))).alias("ask_shares"))
    return (per_side.groupBy("token_id", "timestamp_unix")
            .agg(F.max("retrieve_time").alias("retrieve_time"),
                 F.max("best_bid").alias("best_bid"), F.min("best_ask").alias("best_ask"),
                 F.sum("bid_shares").alias("bid_shares"), F.sum("ask_shares").alias("ask_shares"))
            .select("token_id", seconds_to_timestamp("timestamp_unix").alias("book_time"),
                    "retrieve_time", "best_bid", "best_ask", "bid_shares", "ask_shares",
                    ((F.col("best_bid") + F.col("best_ask")) / 2).alias("mid")))
