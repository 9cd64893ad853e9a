"""Current-state and history reports over the price tracker and the quote tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.snapshots import last_n_snapshots, latest_snapshot, ranked, top_k

MOVER_COLUMNS = ["question_id", "question", "token_id", "tags", "outcome", "current_price",
                 "prev_list_price", "price_change", "pct_change", "market_id", "asset_id",
                 "retrieve_time"]


def token_movers(tracker: DataFrame) -> DataFrame:
    """Each token's mid in the newest snapshot against its previous row.

    The tracker is narrowed to the two newest snapshots first (which defines the
    answer), then ``lag`` runs per token.
    """
    recent = last_n_snapshots(tracker, 2)
    w = Window.partitionBy("token_id").orderBy(
        F.col("retrieve_time").asc_nulls_first(), F.col("market_id").asc_nulls_first(),
        F.col("asset_id").asc_nulls_first())
    lagged = recent.withColumn("prev_list_price", F.lag("list_price").over(w))
    moved = lagged.where(F.col("list_price").isNotNull() & F.col("prev_list_price").isNotNull())
    change = F.col("list_price") - F.col("prev_list_price")
    return moved.select(
        "question_id", "question", "token_id", "tags", "outcome",
        F.col("list_price").alias("current_price"), "prev_list_price",
        change.alias("price_change"),
        F.when(F.col("prev_list_price") != 0, change / F.col("prev_list_price") * 100)
        .alias("pct_change"),
        "market_id", "asset_id", "retrieve_time")


def _mover_ties() -> list[Column]:
    return [F.col("token_id").asc(), F.col("market_id").asc(), F.col("asset_id").asc(),
            F.col("retrieve_time").asc()]


def top_gainers(movers: DataFrame, k: int = 5) -> DataFrame:
    rows = movers.where(F.col("pct_change") > 0)
    return top_k(rows, k, [F.col("pct_change").desc()] + _mover_ties()).select(
        "rank", *MOVER_COLUMNS)


def top_losers(movers: DataFrame, k: int = 5) -> DataFrame:
    rows = movers.where(F.col("pct_change") < 0)
    return top_k(rows, k, [F.col("pct_change").asc()] + _mover_ties()).select(
        "rank", *MOVER_COLUMNS)


def top_absolute_movers(movers: DataFrame, k: int = 5) -> DataFrame:
    rows = movers.withColumn("_abs", F.abs("price_change"))
    return top_k(rows, k, [F.col("_abs").desc()] + _mover_ties()).select(
        "rank", *MOVER_COLUMNS)


def widest_spreads(tracker: DataFrame, k: int = 10) -> DataFrame:
    """Two-sided tokens of the newest snapshot with the widest spread relative to mid."""
    rows = latest_snapshot(tracker).where(
        F.col("ask_price").isNotNull() & F.col("bid_price").isNotNull())
    mid = (F.col("ask_price") + F.col("bid_price")) / 2
    spread = F.col("ask_price") - F.col("bid_price")
    rows = rows.select("question", "outcome", "tags", "token_id", "market_id", "asset_id",
                       "ask_price", "bid_price", spread.alias("spread"),
                       F.when(mid != 0, spread / mid * 100).alias("spread_pct"),
                       "bid_shares", "ask_shares")
    order = [F.col("spread_pct").desc_nulls_last(), F.col("token_id").asc(),
             F.col("market_id").asc(), F.col("asset_id").asc()]
    return top_k(rows, k, order).select(
        "rank", "question", "outcome", "tags", "token_id", "ask_price", "bid_price", "spread",
        "spread_pct", "bid_shares", "ask_shares")


def token_liquidity_rank(tracker: DataFrame, k: int = 20) -> DataFrame:
    """Tokens of the newest snapshot with the most resting shares on both sides."""
    total = F.coalesce(F.col("bid_shares"), F.lit(0.0)) + F.coalesce(F.col("ask_shares"), F.lit(0.0))
    rows = latest_snapshot(tracker).withColumn("total_shares", total)
    order = [F.col("total_shares").desc(), F.col("token_id").asc(), F.col("market_id").asc(),
             F.col("asset_id").asc()]
    return top_k(rows, k, order).select("rank", "question_id", "token_id", "outcome",
                                        "total_shares")


def book_imbalance(tracker: DataFrame) -> DataFrame:
    """How far resting volume leans to the bid (+1) or the ask (-1)."""
    total = F.col("bid_shares") + F.col("ask_shares")
    return tracker.select(
        "question_id", "token_id", "market_id", "asset_id", "retrieve_time",
        "bid_shares", "ask_shares",
        F.when(total != 0, (F.col("bid_shares") - F.col("ask_shares")) / total).alias("imbalance"))


def open_in_newest(quotes: DataFrame, as_of: int) -> DataFrame:
    """Markets of the newest snapshot that end after ``as_of``, with the hours left.

    ``quotes`` holds one row per token and run with levels, so its newest
    snapshot equals that of the order-levels table.
    """
    as_of_ts = F.timestamp_seconds(F.lit(as_of))
    rows = (latest_snapshot(quotes).where(F.col("market_end_date") > as_of_ts)
            .select("question", "tags", "market_end_date").distinct())
    hours = (F.unix_micros("market_end_date") - F.lit(as_of * 1_000_000).cast("bigint")) \
        / F.lit(3_600_000_000)
    return rows.withColumn("hours_until_close", hours.cast("double"))


def closing_markets(quotes: DataFrame, as_of: int) -> DataFrame:
    """The markets of :func:`open_in_newest` ranked soonest first."""
    rows = open_in_newest(quotes, as_of)
    order = [F.col("market_end_date").asc(), F.col("question").asc(),
             F.col("tags").cast("string").asc()]
    return ranked(rows, order).select("rank", "question", "tags", "market_end_date",
                                      "hours_until_close")


def closing_by_tag(closing: DataFrame, tag: str | None = None) -> DataFrame:
    """Closing markets once per tag element; untagged markets keep one row with a NULL tag."""
    rows = closing.select("question", F.explode_outer("tags").alias("tag"),
                          "market_end_date", "hours_until_close")
    if tag is not None:
        rows = rows.where(F.col("tag") == tag)
    return rows


def distinct_tags(closing: DataFrame) -> DataFrame:
    """Distinct tag elements of the closing markets, compared exactly."""
    return (closing.select(F.explode("tags").alias("tag"))
            .where(F.col("tag").isNotNull()).distinct().orderBy("tag"))


def daily_market_activity(quotes: DataFrame) -> DataFrame:
    """Markets, tokens, levels and shares per side with books, per run."""
    return (quotes.groupBy("retrieve_time")
            .agg(F.countDistinct("question_id").alias("markets"),
                 F.countDistinct("token_id").alias("tokens"),
                 F.sum("levels").cast("bigint").alias("levels"),
                 F.sum("bid_shares").alias("bid_shares"),
                 F.sum("ask_shares").alias("ask_shares")))


def implied_probability_sum(tracker: DataFrame, markets: DataFrame) -> DataFrame:
    """Sum of the outcome mids of each question per run, against its listed outcome count."""
    per_token = (tracker.where(F.col("list_price").isNotNull())
                 .groupBy("question_id", "retrieve_time", "token_id")
                 .agg(F.avg("list_price").alias("mid")))
    per_run = (per_token.groupBy("question_id", "retrieve_time")
               .agg(F.count(F.lit(1)).alias("two_sided"), F.sum("mid").alias("prob_sum")))
    runs = tracker.select("question_id", "retrieve_time").distinct()
    listed = markets.select(
        "question_id",
        F.size(F.array_distinct(F.filter(F.transform("tokens", lambda t: t["token_id"]),
                                         lambda x: x.isNotNull() & (x != ""))))
        .cast("bigint").alias("n_listed"))
    out = (runs.join(per_run, ["question_id", "retrieve_time"], "left")
           .join(listed, "question_id", "left"))
    two_sided = F.coalesce(F.col("two_sided"), F.lit(0)).cast("bigint")
    return out.select("question_id", "retrieve_time", two_sided.alias("two_sided"),
                      "n_listed", "prob_sum",
                      (two_sided == F.col("n_listed")).alias("complete"))


def depth_near_touch(markets: DataFrame, books: DataFrame, band: float = 0.05) -> DataFrame:
    """Shares within ``band`` of the best bid and ask for every token of the newest snapshot.

    Books of the newest run are joined to the catalogue once; the best prices are
    a grouped aggregate joined back, so a token polled many times in one run
    never lands in a single window partition.
    """
    from marketlens.operators.books import book_sides, listed_tokens

    newest = books.where(F.col("retrieve_time") == books.where(F.size("orderbook") > 0)
                         .join(listed_tokens(markets).select("token_id"), "token_id", "left_semi")
                         .select(F.max("retrieve_time")).scalar())
    sides = (newest.where(F.size("orderbook") > 0)
             .join(listed_tokens(markets).select("question_id", "token_id"), "token_id"))
    best = (book_sides(newest).join(listed_tokens(markets).select("question_id", "token_id"),
                                    "token_id")
            .groupBy("question_id", "token_id")
            .agg(F.max("best_bid").alias("best_bid"), F.min("best_ask").alias("best_ask")))
    slack = 1e-9
    with_best = sides.join(best, ["question_id", "token_id"])
    side = F.lower("side")

    def within(kind: str) -> Column:
        if kind == "bid":
            keep = lambda k, v: k.cast("double") >= F.col("best_bid") - band - slack
        else:
            keep = lambda k, v: k.cast("double") <= F.col("best_ask") + band + slack
        kept = F.map_values(F.map_filter("orderbook", keep))
        return F.aggregate(kept, F.lit(None).cast("double"),
                           lambda acc, x: F.when(x.isNull(), acc).when(acc.isNull(), x)
                           .otherwise(acc + x))

    per_book = with_best.select(
        "question_id", "token_id",
        F.when(side == "bid", within("bid")).alias("bid_depth"),
        F.when(side == "ask", within("ask")).alias("ask_depth"))
    depth = per_book.groupBy("question_id", "token_id").agg(
        F.sum("bid_depth").alias("bid_depth"), F.sum("ask_depth").alias("ask_depth"))
    return best.join(depth, ["question_id", "token_id"]).select(
        "question_id", "token_id", "best_bid", "best_ask",
        F.when(F.col("best_bid").isNotNull(), F.col("bid_depth")).alias("bid_depth"),
        F.when(F.col("best_ask").isNotNull(), F.col("ask_depth")).alias("ask_depth"))


def hourly_mid_bars(series: DataFrame) -> DataFrame:
    """Hourly open, high, low and close of each token's book mid."""
    rows = series.where(F.col("mid").isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", "book_time"))
    return (rows.groupBy("token_id", "hour_start")
            .agg(F.min_by("mid", "book_time").alias("open"), F.max("mid").alias("high"),
                 F.min("mid").alias("low"), F.max_by("mid", "book_time").alias("close"),
                 F.count(F.lit(1)).alias("books")))


def resolution_calibration(tracker: DataFrame, markets: DataFrame) -> DataFrame:
    """Win rate of resolved tokens by decile of their last observed mid."""
    resolved = markets.where(F.exists("tokens", lambda t: F.coalesce(t["winner"], F.lit(False)))) \
        .select("question_id")
    last = (tracker.where(F.col("list_price").isNotNull())
            .join(resolved, "question_id", "left_semi")
            .groupBy("question_id", "token_id")
            .agg(F.max_by(F.struct("list_price", "winner"),
                          F.struct("retrieve_time", "asset_id", "market_id")).alias("last")))
    bucket = F.least(F.floor(F.col("last.list_price") * 10), F.lit(9)).cast("int")
    return (last.withColumn("bucket", bucket)
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.count(F.when(F.col("last.winner"), F.lit(1))).alias("winners"),
                 F.avg("last.list_price").alias("mean_mid"))
            .select("bucket", "tokens", "winners",
                    (F.col("winners") / F.col("tokens")).alias("win_rate"), "mean_mid"))
