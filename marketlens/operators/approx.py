"""Sketch-based estimates: distinct tokens, spread quantiles and the busiest tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.snapshots import top_k


def approx_distinct_tokens_daily(books: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens with a stored book per UTC day.

    ``rsd`` 0.01 makes the 5% tolerance five standard errors wide.
    """
    day = F.to_date(F.timestamp_seconds("retrieve_time")).alias("day")
    return books.groupBy(day).agg(
        F.approx_count_distinct("token_id", rsd).alias("distinct_tokens"),
        F.count(F.lit(1)).alias("books"))


def approx_spread_quantiles(tracker: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile spread per snapshot from a quantile sketch.

    The sketch's rank error is 1/accuracy of the count and its answers are
    spreads that occur in the data.
    """
    q = F.percentile_approx("market_spread", [0.5, 0.9, 0.99], accuracy)
    agg = (tracker.where(F.col("market_spread").isNotNull())
           .groupBy("retrieve_time")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("retrieve_time", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_busiest_tokens(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tokens with the most landed responses.

    Counting per token is a partially aggregated group-by whose output has one
    row per token, so the counts are exact at no more cost than a sketch would
    need; the top-k runs per partition before one small merge.
    """
    counts = snapshots.groupBy("token_id").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, [F.col("requests").desc(), F.col("token_id").asc()]).select(
        F.col("rank").cast("int").alias("rank"), "token_id", "requests")


def daily_summaries(tracker: DataFrame) -> DataFrame:
    """One row per UTC date of tracker rows, from which any period can be answered.

    ``token_sketch`` (HyperLogLog) and ``spread_sketch`` (KLL quantiles, NULL without
    spreads) merge across dates, so a token seen on several days counts once.  Their
    standard errors are below 1% of the distinct tokens and 0.3% of the ranks.
    """
    spread = F.col("market_spread")
    return tracker.groupBy(F.to_date("retrieve_time").alias("day")).agg(
        F.count(F.lit(1)).alias("books"), F.count(spread).alias("spreads"),
        F.hll_sketch_agg("token_id", 14).alias("token_sketch"),
        F.when(F.count(spread) > 0, F.kll_sketch_agg_double(spread, 1000)).alias("spread_sketch"))


def rolling_activity(summaries: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Tokens and spreads over the ``periods`` (days) up to each date, from daily summaries alone."""
    days = F.explode(F.array(*[F.lit(p) for p in periods])).alias("days")
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", F.col("days") - 1))).alias("last_day")
    spread = summaries.select("*", days).select("*", ends)
    merged = spread.join(summaries.select(F.col("day").alias("last_day")), "last_day", "left_semi") \
        .groupBy("last_day", "days").agg(
            F.sum("books").alias("books"), F.hll_sketch_estimate(F.hll_union_agg("token_sketch")).alias("tokens"),
            F.sum("spreads").alias("spreads"),
            F.when(F.sum("spreads") > 0, F.kll_merge_agg_double("spread_sketch")).alias("sketch"))
    return merged.select("last_day", "days", "books", "tokens", "spreads", *[
        F.when(F.col("spreads") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
        for name, q in (("median_spread", 0.5), ("p90_spread", 0.9))])
