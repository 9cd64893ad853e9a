"""Report jobs over the quote tables: arbitrage, movers, spreads, depth and closing markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import AS_OF_DEFAULT
from marketlens.operators import approx as ap
from marketlens.operators import arbitrage as arb
from marketlens.operators import books as bk
from marketlens.operators import classifier as cl
from marketlens.operators import display as dp
from marketlens.operators import history as hi
from marketlens.operators import normalize as nz
from marketlens.operators import reports as rp
from marketlens.operators import trading as tr
from marketlens.operators.snapshots import ranked
from marketlens.plans import common as C
from marketlens.session import ensure_checkpoint_dir


def arbitrage_opportunities(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flagged two-outcome arbitrages of the newest snapshot, best first."""
    return arb.arbitrage_opportunities(C.newest_arbitrage(spark, landing_dir))


def arbitrage_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arb.arbitrage_history(C.arbitrage(spark, landing_dir))


def _capacity(spark: SparkSession, landing_dir: str) -> DataFrame:
    markets, books = C.catalogue(spark, landing_dir), C.books(spark, landing_dir)
    return arb.arbitrage_capacity(C.arbitrage(spark, landing_dir), markets, books)


def arbitrage_capacity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share pairs that each flagged arbitrage could buy from the resting orders, their cost and profit."""
    return _capacity(spark, landing_dir).drop("outcomes")


def arbitrage_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What buying every flagged arbitrage to its full depth would have earned, per run and in total."""
    winners = hi.resolutions(C.entries(spark, landing_dir, C.RESULT_FIELDS)).select("question_id", "winner")
    return arb.arbitrage_backtest(_capacity(spark, landing_dir), winners)


def cross_market_arbitrage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outcomes that cost under $1 together across markets that ask the same question."""
    return tr.cross_market_arbitrage(C.catalogue(spark, landing_dir), C.best_asks(spark, landing_dir))


def liquidity_rewards(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT) -> DataFrame:
    """Open markets that pay for resting orders and the shares that compete for each reward."""
    newest = nz.load_books(nz.newest_books(nz.books_since(C.snapshots(spark, landing_dir), runs=1)))
    return tr.liquidity_rewards(C.markets(spark, landing_dir, (*C.QUOTE_FIELDS, "rewards")), newest, as_of)


def rolling_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active tokens and typical spreads over the week and month up to each day.

    The daily summaries go to the table ``daily_activity``, which answers any other period too.
    """
    summaries = C.warehouse(spark, landing_dir).replace("daily_activity", ap.daily_summaries(C.price_tracker(spark, landing_dir)))
    return ap.rolling_activity(summaries)


def multi_outcome_arbitrage(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arb.multi_outcome_arbitrage(C.catalogue(spark, landing_dir), C.best_asks(spark, landing_dir))


def neg_risk_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arb.neg_risk_groups(C.catalogue(spark, landing_dir), C.best_asks(spark, landing_dir))


def token_movers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.token_movers(C.price_tracker(spark, landing_dir, runs=2))


def top_gainers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.top_gainers(rp.token_movers(C.price_tracker(spark, landing_dir, runs=2)))


def top_losers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.top_losers(rp.token_movers(C.price_tracker(spark, landing_dir, runs=2)))


def top_absolute_movers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.top_absolute_movers(rp.token_movers(C.price_tracker(spark, landing_dir, runs=2)))


def widest_spreads(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.widest_spreads(C.price_tracker(spark, landing_dir, runs=1))


def token_liquidity_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.token_liquidity_rank(C.price_tracker(spark, landing_dir, runs=1))


def book_imbalance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.book_imbalance(C.price_tracker(spark, landing_dir))


def closing_markets(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT) -> DataFrame:
    return rp.closing_markets(C.quotes(spark, landing_dir, runs=1), as_of)


def closing_by_tag(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT,
                   tag: str | None = None) -> DataFrame:
    return rp.closing_by_tag(rp.open_in_newest(C.quotes(spark, landing_dir, runs=1), as_of), tag)


def distinct_tags(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT) -> DataFrame:
    return rp.distinct_tags(rp.open_in_newest(C.quotes(spark, landing_dir, runs=1), as_of))


def daily_market_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.daily_market_activity(C.quotes(spark, landing_dir))


def implied_probability_sum(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.implied_probability_sum(C.price_tracker(spark, landing_dir), C.catalogue(spark, landing_dir))


def depth_near_touch(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.depth_near_touch(C.catalogue(spark, landing_dir), C.recent_books(spark, landing_dir, runs=1))


def hourly_mid_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.hourly_mid_bars(bk.book_time_series(C.books(spark, landing_dir)))


def resolution_calibration(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.resolution_calibration(C.price_tracker(spark, landing_dir), C.catalogue(spark, landing_dir))


def approx_distinct_tokens_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ap.approx_distinct_tokens_daily(C.books(spark, landing_dir))


def approx_spread_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ap.approx_spread_quantiles(C.price_tracker(spark, landing_dir))


def approx_busiest_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ap.approx_busiest_tokens(C.snapshots(spark, landing_dir))


def format_report(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT) -> DataFrame:
    """Six reports as users read them, one row per cell: report, rank, display name, text."""
    movers = rp.token_movers(C.price_tracker(spark, landing_dir, runs=2))
    closing = closing_by_tag(spark, landing_dir, as_of)
    return dp.report_cells({
        "arbitrage_opportunities": arbitrage_opportunities(spark, landing_dir),
        "top_gainers": rp.top_gainers(movers),
        "top_losers": rp.top_losers(movers),
        "top_absolute_movers": rp.top_absolute_movers(movers),
        "widest_spreads": widest_spreads(spark, landing_dir),
        "closing_by_tag": ranked(closing, [F.col(c).asc_nulls_first() for c in ("hours_until_close", "question", "tag")]),
    })


def winner_classifier(spark: SparkSession, landing_dir: str, as_of: int = AS_OF_DEFAULT) -> DataFrame:
    """Chance that each token of a still-open market wins, from a model learned on the
    book histories of resolved markets.

    Every open token with orders gets a row.  ``model`` says where its chance comes
    from: ``logistic``, or ``last_mid`` (the market's own price) when no resolved
    market with both winners and losers is there to learn from.
    """
    ensure_checkpoint_dir(spark)
    quotes = C.quotes(spark, landing_dir)
    labels = cl.resolved_labels(C.entries(spark, landing_dir))
    history = cl.token_features(quotes, F.col("retrieve_time") < F.col("market_end_date"))
    # Model fitting makes many passes; cut the lineage once (into spark.checkpoint.dir)
    # so each pass reads the small feature table instead of recomputing it.
    training = history.join(labels, ["question_id", "token_id"]).where("label IS NOT NULL") \
        .checkpoint(eager=True)
    as_of_ts = F.timestamp_seconds(F.lit(as_of))
    open_markets = (C.catalogue(spark, landing_dir)
                    .where(F.timestamp_seconds("end_date_iso") > as_of_ts)
                    .select("question_id", "question"))
    current = (cl.token_features(quotes, F.col("retrieve_time") <= as_of_ts)
               .join(open_markets, "question_id"))
    classes = training.select("label").distinct().limit(2).count()
    if classes < 2:
        scored = current.withColumn("win_probability", F.col("last_mid")).withColumn("model", F.lit("last_mid"))
    else:
        scored = cl.score_tokens(cl.fit_winner_model(training), current).withColumn("model", F.lit("logistic"))
    return scored.select("question_id", "question", "token_id", "outcome", "last_mid",
                         "win_probability", "model")


HORIZONS = (1, 3, 7)            # days before a question's end
TEST_FROM = 1_795_132_800       # 2026-11-20 00:00 UTC


def winner_classifier_eval(spark: SparkSession, landing_dir: str, test_from: int = TEST_FROM) -> DataFrame:
    """How well the token-win model foretells questions that ended after everything it has seen.

    It learns from pages and books landed before ``test_from`` and is tried on
    questions ending from then on, next to the plain last mid price.
    """
    ensure_checkpoint_dir(spark)
    start = F.timestamp_seconds(F.lit(test_from))
    entries, snapshots = C.entries(spark, landing_dir, C.RESULT_FIELDS), C.snapshots(spark, landing_dir)

    def series(landed: DataFrame) -> DataFrame:
        return bk.book_time_series(nz.load_books(nz.newest_books(landed)))

    training = cl.features_before_end(series(snapshots.where(F.col("retrieve_time") < test_from)),
                                      hi.resolutions(entries.where(F.col("fetched_at") < start)), HORIZONS).checkpoint()
    later = hi.resolutions(entries).where(F.col("end") >= start)
    features = cl.features_before_end(series(snapshots), later, HORIZONS)
    if training.select("label").distinct().limit(2).count() < 2:
        scored = features.withColumn("win_probability", F.lit(None).cast("double"))
    else:
        scored = cl.score_tokens(cl.fit_winner_model(training), features)
    return cl.evaluate(scored, HORIZONS)
