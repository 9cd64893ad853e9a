"""What to trade on beyond one market: cheaper copies of an outcome, and pay for resting orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.arbitrage import MIN_EDGE
from marketlens.operators.books import first_places


def plain_text(text: Column) -> Column:
    """Lower case, with single spaces for runs of any white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def cross_market_arbitrage(markets: DataFrame, asks: DataFrame) -> DataFrame:
    """Outcomes that cost under $1 together when each is bought in the cheapest of several
    markets that ask the same question.

    Markets ask the same when question, end date and set of outcomes agree as
    :func:`plain_text`.  One row per arbitrage and outcome.
    """
    outcomes = F.transform("tokens", lambda t: plain_text(t["outcome"]))
    asked = markets.where("question_id IS NOT NULL AND question IS NOT NULL").where(~F.exists("tokens", lambda t: t["outcome"].isNull())) \
        .select("question_id", plain_text(F.col("question")).alias("asked"),
                F.to_date(F.timestamp_seconds("end_date_iso")).alias("ends"), F.array_sort(F.array_distinct(outcomes)).alias("outcomes"))
    groups = asked.groupBy("asked", "ends", "outcomes").agg(F.collect_list("question_id").alias("members")) \
        .where(F.size("members") > 1) \
        .select(F.array_min("members").alias("group_id"), F.size("outcomes").alias("n"), F.explode("members").alias("question_id"))
    offers = asks.where("ask_price IS NOT NULL").join(groups, "question_id")
    cheapest = offers.groupBy("group_id", "n", "retrieve_time", plain_text(F.col("outcome")).alias("same")).agg(
        F.min(F.struct("ask_price", "question_id", "token_id", "outcome")).alias("buy"))
    sets = cheapest.groupBy("group_id", "n", "retrieve_time").agg(F.sort_array(F.collect_list("buy")).alias("buys"))
    cost = F.aggregate("buys", F.lit(0.0), lambda total, buy: total + buy["ask_price"])
    found = sets.where((F.size("buys") == F.col("n")) & (F.size(F.array_distinct("buys.question_id")) > 1)) \
        .withColumn("cost", cost).where(F.col("cost") < 1 - MIN_EDGE)
    return found.select("group_id", "retrieve_time", "cost", F.inline("buys")).select(
        "group_id", "retrieve_time", "question_id", "token_id", "outcome", "ask_price", "cost", (1 - F.col("cost")).alias("profit"))


def _number(json: Column, path: str) -> Column:
    """A number inside a variant; 0 if there is none or it is something else."""
    kind = F.schema_of_variant(F.try_variant_get(json, path, "variant"))
    return F.coalesce(F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(json, path, "double")), F.lit(0.0))


def liquidity_rewards(markets: DataFrame, books: DataFrame, as_of: int) -> DataFrame:
    """Open markets that pay for resting orders, with the shares that already compete for the reward.

    An order earns if it has at least ``min_size`` shares within ``max_spread`` cents of
    the mid.  Of each token only the newest book of the table's newest run counts.
    """
    terms = F.try_parse_json("rewards")
    rates = F.transform(F.try_variant_get(terms, "$.rates", "array<variant>"), lambda rate: _number(rate, "$.rewards_daily_rate"))
    paying = markets.where(F.col("accepting_orders") & (F.col("end_date_iso") > as_of)).select(
        "question_id", "question", F.aggregate(F.coalesce(rates, F.array().cast("array<double>")), F.lit(0.0),
                                               lambda total, rate: total + rate).alias("daily_reward"),
        _number(terms, "$.min_size").alias("min_size"), _number(terms, "$.max_spread").alias("max_spread"),
        F.transform(first_places(), lambda t: t["token_id"]).alias("tokens")).where("daily_reward > 0")

    run = books.where(F.col("retrieve_time") == books.select(F.max("retrieve_time")).scalar())
    newest = Window.partitionBy("token_id")
    sides = run.withColumn("newest", F.max("timestamp_unix").over(newest)).where("timestamp_unix = newest") \
        .select("token_id", "side", F.transform(F.map_entries("orderbook"), lambda level: F.struct(
            level["key"].cast("double").alias("price"), level["value"].alias("size"))).alias("levels"))
    quotes = sides.groupBy("token_id").agg(
        ((F.max(F.when(F.col("side") == "bid", F.array_max("levels.price")))
          + F.min(F.when(F.col("side") == "ask", F.array_min("levels.price")))) / 2).alias("mid"),
        F.flatten(F.collect_list("levels")).alias("levels")).where("mid IS NOT NULL")

    earns = F.filter("levels", lambda level: (level["size"] >= F.col("min_size"))
                     & (F.abs(level["price"] - F.col("mid")) * 100 <= F.col("max_spread") + 1e-9))
    shares = F.aggregate(earns, F.lit(0.0), lambda total, level: total + level["size"])
    competing = paying.select("question_id", "min_size", "max_spread", F.explode("tokens").alias("token_id")) \
        .join(quotes, "token_id").groupBy("question_id").agg(F.sum(shares).alias("qualifying_shares"))
    return paying.drop("tokens").join(competing, "question_id", "left") \
        .withColumn("reward_per_share", F.try_divide("daily_reward", "qualifying_shares"))
