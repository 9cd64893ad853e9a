"""Outcome sets, best asks and the two-outcome arbitrage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.books import listed_tokens
from marketlens.operators.snapshots import latest_snapshot, ranked
from marketlens.schemas import ARBITRAGE_COLUMNS

QUESTION_RUN = ["question_id", "question", "retrieve_time"]
MIN_EDGE = 1e-9  # a pair of shares must cost less than $1 by more than this
BEST_ASK_KEY = ["question_id", "question", "tags", "outcome", "winner", "token_id",
                "market_id", "asset_id", "retrieve_time", "market_end_date"]


def outcome_sets(quotes: DataFrame) -> DataFrame:
    """Sorted (binary order) distinct outcomes with any level, per question and run."""
    return (quotes.groupBy(*QUESTION_RUN)
            .agg(F.array_sort(F.collect_set("outcome")).alias("outcomes")))


def best_asks(quotes: DataFrame) -> DataFrame:
    """Lowest ask per token and run (NULL for a bid-only token) with the question's
    outcome set of that run attached.

    The outcome set is a window over the per-token rows of one question and run,
    which replaces a second aggregation and a join back.
    """
    w = Window.partitionBy(*QUESTION_RUN)
    return quotes.select(
        *BEST_ASK_KEY,
        F.array_sort(F.collect_set("outcome").over(w)).alias("outcomes"),
        "ask_price")


def build_arbitrage(asks: DataFrame) -> DataFrame:
    """Pairs the best asks of questions with at most two outcomes per run.

    ``outcomes[1]`` is read as No and ``outcomes[2]`` as Yes, ignoring case;
    ``is_arbitrage`` is 1 when both asks together cost under $1, else 0.
    """
    first = F.lower(F.try_element_at("outcomes", F.lit(1)))
    second = F.lower(F.try_element_at("outcomes", F.lit(2)))
    is_no = F.lower("outcome") == first
    is_yes = F.lower("outcome") == second
    agg = (asks.where(F.size("outcomes") <= 2)
           .groupBy("question_id", "question", "tags", "market_id", "retrieve_time",
                    "market_end_date", "outcomes")
           .agg(F.max(F.when(is_yes, F.col("ask_price"))).alias("yes_price"),
                F.max(F.when(is_no, F.col("ask_price"))).alias("no_price"),
                F.count(F.when(is_yes, F.lit(1))).alias("yes_instances"),
                F.count(F.when(is_no, F.lit(1))).alias("no_instances")))
    flag = F.when(F.col("yes_price") + F.col("no_price") < 1, F.lit(1)).otherwise(F.lit(0))
    return agg.withColumn("is_arbitrage", flag.cast("int")).select(*ARBITRAGE_COLUMNS)


def profit_pct(yes: str = "yes_price", no: str = "no_price"):
    """Guaranteed profit as a share of the $1 payout, before fees and depth."""
    return (1 - (F.col(yes) + F.col(no))) * 100


def arbitrage_opportunities(arbitrage: DataFrame) -> DataFrame:
    """Flagged arbitrages of the newest snapshot, most profitable first."""
    rows = (latest_snapshot(arbitrage).where(F.col("is_arbitrage") == 1)
            .select("question_id", "question", "tags", "yes_price", "no_price",
                    profit_pct().alias("guaranteed_profit_percentage")))
    out = ranked(rows, [F.col("guaranteed_profit_percentage").desc(), F.col("question_id").asc()])
    return out.select("rank", "question_id", "question", "tags", "yes_price", "no_price",
                      "guaranteed_profit_percentage")


def arbitrage_history(arbitrage: DataFrame) -> DataFrame:
    """How often and how profitably each question was flagged over all snapshots."""
    flagged = F.col("is_arbitrage") == 1
    return (arbitrage.groupBy("question_id", "market_id")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count(F.when(flagged, F.lit(1))).alias("flagged"),
                 F.max(F.when(flagged, profit_pct())).alias("best_profit_pct"),
                 F.min(F.when(flagged, F.col("retrieve_time"))).alias("first_flagged"),
                 F.max(F.when(flagged, F.col("retrieve_time"))).alias("last_flagged")))


def multi_outcome_arbitrage(markets: DataFrame, asks: DataFrame) -> DataFrame:
    """Snapshots where one share of every listed outcome costs under $1 in total.

    Listed outcomes are the market's distinct non-empty token ids; a token with
    no ask (or no book) in the run leaves the row unflagged.
    """
    listed = markets.select(
        "question_id",
        F.size(F.array_distinct(F.filter(F.transform("tokens", lambda t: t["token_id"]),
                                         lambda x: x.isNotNull() & (x != ""))))
        .cast("int").alias("n_outcomes"))
    per_token = (asks.groupBy("question_id", "retrieve_time", "token_id")
                 .agg(F.min("ask_price").alias("ask")))
    per_run = (per_token.groupBy("question_id", "retrieve_time")
               .agg(F.count("ask").cast("int").alias("priced"),
                    F.sum("ask").alias("ask_sum")))
    out = per_run.join(listed, "question_id")
    return out.select(
        "question_id", "retrieve_time", "n_outcomes", "priced", "ask_sum",
        ((F.col("priced") == F.col("n_outcomes")) & (F.col("ask_sum") < 1)).alias("is_arbitrage"))


def neg_risk_groups(markets: DataFrame, asks: DataFrame) -> DataFrame:
    """Sum of the Yes asks of each neg-risk group of linked markets per run."""
    members = (markets.where(F.col("neg_risk") & F.col("neg_risk_market_id").isNotNull())
               .select("question_id", "neg_risk_market_id"))
    sizes = members.groupBy("neg_risk_market_id").agg(F.count(F.lit(1)).alias("n_members"))
    is_yes = F.lower("outcome") == "yes"
    per_member = (asks.join(members, "question_id")
                  .groupBy("neg_risk_market_id", "retrieve_time", "question_id")
                  .agg(F.min(F.when(is_yes, F.col("ask_price"))).alias("yes_ask")))
    per_group = (per_member.groupBy("neg_risk_market_id", "retrieve_time")
                 .agg(F.count("yes_ask").alias("priced"), F.sum("yes_ask").alias("yes_ask_sum")))
    return (per_group.join(sizes, "neg_risk_market_id")
            .select("neg_risk_market_id", "retrieve_time", "n_members", "priced", "yes_ask_sum",
                    (F.col("priced") == F.col("n_members")).alias("complete")))


def arbitrage_capacity(arbitrage: DataFrame, markets: DataFrame, books: DataFrame) -> DataFrame:
    """How many pairs of shares each flagged arbitrage can buy from the resting orders, and at what cost.

    The asks of either outcome, cheapest first, form a price curve over the number of
    shares bought.  Both curves are cut at all their steps; within a piece, one pair
    has one cost.  Costs only rise, so the pieces under $1 are what can be bought.
    Of each token only its newest book of the run counts.  ``outcomes`` is carried along.
    """
    key = ["question_id", "market_id", "retrieve_time"]
    flagged = arbitrage.where(F.col("is_arbitrage") == 1).select(*key, "outcomes")
    sides = F.array(*[F.struct(F.lower(F.try_element_at("outcomes", F.lit(i))).alias("outcome"), F.lit(i == 2).alias("yes"))
                      for i in (1, 2)])
    legs = flagged.select(*key, F.inline(sides))
    tokens = listed_tokens(markets).select("question_id", "token_id", F.lower("outcome").alias("outcome"))
    wanted = legs.join(tokens, ["question_id", "outcome"]).select(*key, "yes", "token_id").alias("w")

    # Joined before any level is unnested; NULL markets are equal here.
    stored = books.where(F.size("orderbook") > 0).select(
        "token_id", "market_id", F.timestamp_seconds("retrieve_time").alias("retrieve_time"), "timestamp_unix",
        (F.lower("side") == "ask").alias("is_ask"), "orderbook").alias("b")
    found = wanted.join(stored, (F.col("w.token_id") == F.col("b.token_id"))
                        & (F.col("w.retrieve_time") == F.col("b.retrieve_time"))
                        & F.col("w.market_id").eqNullSafe(F.col("b.market_id")))
    newest = found.groupBy(*[F.col(f"w.{c}") for c in (*key, "yes", "token_id")]).agg(
        F.max_by(F.when(F.col("is_ask"), F.col("orderbook")), F.struct("timestamp_unix", "is_ask")).alias("asks"))
    asks = (newest.select(*key, "yes", F.explode("asks").alias("price", "shares")).where("shares > 0")
            .withColumn("price", F.col("price").cast("double")))

    side = Window.partitionBy(*key, "yes").orderBy("price", "shares").rowsBetween(Window.unboundedPreceding, 0)
    cuts = asks.groupBy(*key, "yes", "price").agg(F.sum("shares").alias("shares")).withColumn("upto", F.sum("shares").over(side))
    along = Window.partitionBy(*key).orderBy("upto", "yes")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    yes_price, no_price = (F.first(F.when(F.col("yes") == yes, F.col("price")), ignorenulls=True).over(ahead)
                           for yes in (True, False))
    pieces = cuts.select(*key, (F.col("upto") - F.coalesce(F.lag("upto").over(along), F.lit(0.0))).alias("shares"),
                         (yes_price + no_price).alias("pair_cost")).where(F.col("pair_cost") < 1 - MIN_EDGE)
    bought = pieces.groupBy(*key).agg(F.sum("shares").alias("pairs"), F.sum(F.col("shares") * F.col("pair_cost")).alias("cost"))

    f, b = flagged.alias("f"), bought.alias("b")
    same = (F.col("f.question_id") == F.col("b.question_id")) & (F.col("f.retrieve_time") == F.col("b.retrieve_time")) \
        & F.col("f.market_id").eqNullSafe(F.col("b.market_id"))
    pairs, cost = F.coalesce("b.pairs", F.lit(0.0)), F.coalesce("b.cost", F.lit(0.0))
    return f.join(b, same, "left").select(*[F.col(f"f.{c}") for c in (*key, "outcomes")], pairs.alias("pairs"),
                                          cost.alias("cost"), (pairs - cost).alias("profit"))


def arbitrage_backtest(capacity: DataFrame, winners: DataFrame) -> DataFrame:
    """What buying every arbitrage to its full depth and holding to resolution earns, per run.

    ``winners`` has the ``question_id`` and ``winner`` (an outcome) of each resolved
    question.  A pair pays $1 if either of its outcomes wins and nothing otherwise.
    """
    trades = capacity.where("pairs > 0").join(winners.withColumn("resolved", F.lit(True)), "question_id", "left")
    resolved = F.col("resolved").isNotNull()
    wins = F.coalesce(F.exists("outcomes", lambda o: F.lower(o) == F.lower("winner")), F.lit(False))
    total = {
        "cost": F.when(resolved, F.col("cost")),
        "open_cost": F.when(~resolved, F.col("cost")),
        "payout": F.when(resolved & wins, F.col("pairs")),
    }
    runs = trades.groupBy("retrieve_time").agg(
        F.count(F.lit(1)).alias("trades"), F.count("resolved").alias("resolved"),
        *[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in total.items()])
    # One row per run is left here.
    so_far = Window.orderBy("retrieve_time").rowsBetween(Window.unboundedPreceding, 0)
    profit = F.col("payout") - F.col("cost")
    return runs.select("retrieve_time", "trades", "resolved", "cost", "open_cost", "payout", profit.alias("profit"),
                       F.sum(profit).over(so_far).alias("total_profit"))
