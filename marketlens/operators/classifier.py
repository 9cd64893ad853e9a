"""A logistic model of the chance that a token wins, learned from its book history.

Features are per-token aggregates of the price tracker (last, first and mean
mid, mid range, last spread, mean book imbalance, run count), taken only from
runs before the market's end so that post-resolution prices do not leak into
training.  Labels are the winner flags of the latest catalogue entry of each
resolved market.  Training and scoring are Spark ML stages, so both run
distributed; the fitted model is a handful of coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.books import first_places

FEATURES = ["last_mid", "first_mid", "mean_mid", "mid_range", "last_spread", "mean_imbalance", "runs"]
TOKEN = ["question_id", "token_id"]


def token_features(quotes: DataFrame, before: F.Column | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (question_id, token_id) and ``keys`` aggregates of its runs with orders, optionally only runs
    satisfying ``before`` (a condition on the quote rows).

    A share pays between $0 and $1, so a side without orders counts as a bid of 0 or an ask of 1.
    """
    rows = quotes if before is None else quotes.where(before)
    ask, bid = F.coalesce("ask_price", F.lit(1.0)), F.coalesce("bid_price", F.lit(0.0))
    bids, asks = F.coalesce("bid_shares", F.lit(0.0)), F.coalesce("ask_shares", F.lit(0.0))
    mid = (ask + bid) / 2
    imbalance = F.when(bids + asks != 0, (bids - asks) / (bids + asks))
    rows = rows.select(*TOKEN, *keys, "outcome", "retrieve_time", mid.alias("mid"),
                       (ask - bid).alias("spread"),
                       imbalance.alias("imbalance"))
    return (rows.groupBy(*TOKEN, *keys)
            .agg(F.first("outcome", ignorenulls=True).alias("outcome"),
                 F.max_by("mid", "retrieve_time").alias("last_mid"),
                 F.min_by("mid", "retrieve_time").alias("first_mid"),
                 F.avg("mid").alias("mean_mid"),
                 (F.max("mid") - F.min("mid")).alias("mid_range"),
                 F.max_by("spread", "retrieve_time").alias("last_spread"),
                 F.coalesce(F.avg("imbalance"), F.lit(0.0)).alias("mean_imbalance"),
                 F.count(F.lit(1)).cast("double").alias("runs")))


def resolved_labels(entries: DataFrame) -> DataFrame:
    """Winner flag (1.0 or 0.0) of every token of markets that some fetch reports resolved,
    from the latest such entry of each market."""
    resolved = entries.where(F.exists("tokens", lambda t: F.coalesce(t["winner"], F.lit(False))))
    latest = (resolved.groupBy("question_id")
              .agg(F.max_by("tokens", F.struct("fetched_at", "page_id", "position")).alias("tokens")))
    return (latest.select("question_id", F.explode("tokens").alias("t"))
            .where(F.col("t.token_id").isNotNull() & (F.col("t.token_id") != ""))
            .groupBy("question_id", F.col("t.token_id").alias("token_id"))
            .agg(F.max(F.col("t.winner").cast("double")).alias("label")))


def fit_winner_model(training: DataFrame) -> PipelineModel:
    """Logistic regression that corrects the market's own price; ``training`` carries ``label``.

    The log-odds of the last mid enter as they are, and the penalty on the features
    pulls the chance towards that mid where the history says little.
    """
    price = SQLTransformer(statement=(
        "SELECT *, ln(greatest(least(last_mid, 0.99D), 0.01D) / (1 - greatest(least(last_mid, 0.99D), 0.01D))) AS market_odds "
        "FROM __THIS__"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label", offsetCol="market_odds",
                                        regParam=0.5, maxIter=50)
    return Pipeline(stages=[price, assembler, model]).fit(training)


def score_tokens(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``win_probability`` for each token row with complete features."""
    return model.transform(features).withColumnRenamed("prediction", "win_probability").drop("features", "market_odds")


def features_before_end(series: DataFrame, resolved: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Features and ``label`` of the tokens of resolved questions, some days before their ends.

    ``series`` has one row per token and book time; for each of ``horizons`` (days) only
    books up to the end less that many days, and with a mid, are looked at.
    """
    token = F.explode(first_places()).alias("t")
    ahead = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days")
    tokens = resolved.where("end IS NOT NULL").select("question_id", "end", token) \
        .select("question_id", "t.token_id", "t.outcome", F.coalesce(F.col("t.winner").cast("double"), F.lit(0.0)).alias("label"),
                "end", ahead) \
        .withColumn("cut", F.col("end") - F.make_dt_interval("horizon_days"))
    books = series.where("mid IS NOT NULL").select(
        "token_id", F.col("book_time").alias("retrieve_time"), F.col("best_ask").alias("ask_price"),
        F.col("best_bid").alias("bid_price"), "bid_shares", "ask_shares")
    seen = books.join(tokens, "token_id").where(F.col("retrieve_time") <= F.col("cut"))
    return token_features(seen, keys=("horizon_days", "label"))


def evaluate(scored: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Accuracy, Brier score and calibration error of ``win_probability`` and of ``last_mid`` per horizon.

    ``win_probability`` may be NULL throughout (no model); its measures are then NULL.
    """
    guesses = F.inline(F.array(*[F.struct(F.lit(name).alias("by"), F.round(c, 6).alias("p"))
                                 for name, c in (("", "win_probability"), ("mid_", "last_mid"))]))
    rows = scored.select("horizon_days", "label", guesses)
    right = (F.col("p") > 0.5) == (F.col("label") == 1)
    buckets = rows.groupBy("horizon_days", "by", F.least(F.floor(F.col("p") * 10), F.lit(9)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("wins"), F.sum("p").alias("p"), F.count_if(right).alias("right"),
        F.sum((F.col("p") - F.col("label")) ** 2).alias("error"))
    measures = buckets.groupBy("horizon_days").agg(
        F.sum(F.when(F.col("by") == "mid_", F.col("n"))).alias("tokens"),
        F.sum(F.when(F.col("by") == "mid_", F.col("wins"))).cast("long").alias("winners"),
        *[(F.sum(F.when((F.col("by") == by) & F.col("p").isNotNull(), value)) / F.sum(F.when(F.col("by") == by, F.col("n"))))
          .alias(by + name) for by in ("", "mid_")
          for name, value in (("accuracy", F.col("right")), ("brier", F.col("error")),
                              ("calibration_error", F.abs(F.col("wins") - F.col("p"))))])
    grid = scored.sparkSession.range(1).select(F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"))
    return grid.join(measures, "horizon_days", "left").na.fill(0, ["tokens", "winners"])
