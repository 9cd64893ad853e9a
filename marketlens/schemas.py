"""Schemas of the landing tables and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, B, I, L, D = T.StringType(), T.BooleanType(), T.IntegerType(), T.LongType(), T.DoubleType()

TOKEN = T.StructType([
    T.StructField("token_id", S),
    T.StructField("outcome", S),
    T.StructField("price", D),
    T.StructField("winner", B),
])

# Fields of one catalogue entry, in the order the catalogue lands them.
MARKET_ENTRY = T.StructType([
    T.StructField("question_id", S),
    T.StructField("condition_id", S),
    T.StructField("question", S),
    T.StructField("description", S),
    T.StructField("market_slug", S),
    T.StructField("end_date_iso", S),
    T.StructField("game_start_time", S),
    T.StructField("accepting_order_timestamp", S),
    T.StructField("accepting_orders", B),
    T.StructField("active", B),
    T.StructField("archived", B),
    T.StructField("closed", B),
    T.StructField("enable_order_book", B),
    T.StructField("is_50_50_outcome", B),
    T.StructField("neg_risk", B),
    T.StructField("notifications_enabled", B),
    T.StructField("fpmm", S),
    T.StructField("icon", S),
    T.StructField("image", S),
    T.StructField("neg_risk_market_id", S),
    T.StructField("neg_risk_request_id", S),
    T.StructField("maker_base_fee", I),
    T.StructField("taker_base_fee", I),
    T.StructField("minimum_order_size", I),
    T.StructField("seconds_delay", I),
    T.StructField("minimum_tick_size", D),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("tokens", T.ArrayType(TOKEN)),
    T.StructField("rewards", S),
])

MARKET_PAGES = T.StructType([
    T.StructField("page_id", L),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("cursor", S),
    T.StructField("next_cursor", S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(MARKET_ENTRY)),
])

BOOK_LEVEL = T.StructType([
    T.StructField("price", S),
    T.StructField("size", S),
    T.StructField("timestamp", S),
])

BOOK_SNAPSHOTS = T.StructType([
    T.StructField("token_id", S),
    T.StructField("retrieve_time", L),
    T.StructField("status", I),
    T.StructField("market", S),
    T.StructField("asset_id", S),
    T.StructField("timestamp", S),
    T.StructField("hash", S),
    T.StructField("bids", T.ArrayType(BOOK_LEVEL)),
    T.StructField("asks", T.ArrayType(BOOK_LEVEL)),
    T.StructField("landed_at", T.TimestampType()),
])

SPOT_DEPTH = T.StructType([
    T.StructField("currency_pair", S),
    T.StructField("retrieve_time", L),
    T.StructField("last_update_id", L),
    T.StructField("bids", T.ArrayType(T.ArrayType(S))),
    T.StructField("asks", T.ArrayType(T.ArrayType(S))),
    T.StructField("landed_at", T.TimestampType()),
])

LANDING = {
    "market_pages": MARKET_PAGES,
    "book_snapshots": BOOK_SNAPSHOTS,
    "spot_depth": SPOT_DEPTH,
}

# Column order of the typed markets table.
MARKET_COLUMNS = [
    "question_id", "condition_id", "question", "description", "market_slug", "fpmm",
    "game_start_time", "icon", "image", "neg_risk_market_id", "neg_risk_request_id",
    "token_outcome", "token_price", "token_token_id", "token_winner",
    "accepting_orders", "active", "archived", "closed", "enable_order_book",
    "is_50_50_outcome", "neg_risk", "notifications_enabled",
    "accepting_order_timestamp", "end_date_iso",
    "maker_base_fee", "taker_base_fee", "minimum_order_size", "seconds_delay",
    "minimum_tick_size", "tags", "tokens", "rewards",
]

BOOK_COLUMNS = ["token_id", "market_id", "asset_id", "timestamp_unix", "retrieve_time",
                "side", "orderbook", "hash"]

SPOT_COLUMNS = ["currency_pair", "retrieve_time", "side", "price", "volume"]

ORDER_LEVEL_COLUMNS = [
    "question_id", "question", "tags", "outcome", "winner", "token_id", "market_id",
    "asset_id", "orderbook_timestamp", "retrieve_time", "market_end_date", "side",
    "price", "shares",
]

PRICE_TRACKER_COLUMNS = [
    "question_id", "question", "tags", "outcome", "winner", "token_id", "market_id",
    "asset_id", "retrieve_time", "ask_price", "bid_price", "market_spread",
    "bid_shares", "ask_shares", "list_price",
]

ARBITRAGE_COLUMNS = [
    "question_id", "question", "tags", "market_id", "retrieve_time", "market_end_date",
    "outcomes", "yes_price", "no_price", "yes_instances", "no_instances", "is_arbitrage",
]

# Keys of the stored tables.
MARKET_KEY = ["question_id"]
BOOK_KEY = ["token_id", "timestamp_unix", "side"]
SPOT_KEY = ["currency_pair", "retrieve_time", "side", "price"]
