"""Accounts of what was landed: the fate of every record, and books that never came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import blank_to_null
from marketlens.functions.times import book_date, strict_iso_timestamp
from marketlens.operators.catalog import tagged_open_markets
from marketlens.operators.normalize import book_seconds, has_real_token
from marketlens.schemas import BOOK_KEY, MARKET_KEY, SPOT_KEY
from marketlens.sources.landing import spot_levels

KEYS = {"markets": MARKET_KEY, "books": BOOK_KEY, "spot": SPOT_KEY}


def _record(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns]).alias("record")


def market_fates(entries: DataFrame) -> DataFrame:
    """``question_id, rejected, record`` of every catalogue entry; ``rejected`` is NULL for those a load considers."""
    end = strict_iso_timestamp("end_date_iso")
    rejected = (F.when(end.isNull(), "bad_end_date").when(end < F.col("fetched_at"), "expired")
                .when(~has_real_token(F.col("tokens")), "no_tokens")
                .when(blank_to_null(F.col("question_id")).isNull(), "no_id"))
    return entries.select("question_id", rejected.alias("rejected"), _record(entries))


def book_fates(snapshots: DataFrame) -> DataFrame:
    """The same for either side of every book response."""
    seconds = book_seconds()
    rejected = F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), "failed").when(seconds.isNull(), "no_time")
    return snapshots.select("token_id", seconds.alias("timestamp_unix"),
                            F.explode(F.array(F.lit("bid"), F.lit("ask"))).alias("side"), rejected.alias("rejected"),
                            _record(snapshots))


def spot_fates(depth: DataFrame) -> DataFrame:
    """The same for every price level of the spot snapshots."""
    levels = spot_levels(depth)
    return levels.select(F.upper(F.trim("currency_pair")).alias("currency_pair"), "retrieve_time", "side", "price",
                         F.when(F.col("price").isNull(), "bad_price").alias("rejected"), _record(levels))


def fate_counts(fates: DataFrame, table: str) -> DataFrame:
    """``table, outcome, records``: how many records were stored, replaced by another one, or rejected.

    A load keeps one record of each key, so counts per key tell both numbers without a sort.
    """
    per_key = fates.groupBy("rejected", *[F.when(F.col("rejected").isNull(), F.col(k)).alias(k) for k in KEYS[table]]) \
        .agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.groupBy("rejected").agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n"))
    accepted = F.col("rejected").isNull()
    outcomes = F.when(accepted, F.array(
        F.struct(F.lit("stored").alias("outcome"), F.col("keys").alias("records")),
        F.struct(F.lit("replaced").alias("outcome"), (F.col("n") - F.col("keys")).alias("records")))) \
        .otherwise(F.array(F.struct(F.col("rejected").alias("outcome"), F.col("n").alias("records"))))
    return counts.select(F.lit(table).alias("table"), F.inline(outcomes)).where("records > 0")


def quarantined(fates: DataFrame, table: str) -> DataFrame:
    """``table, reason, record`` of every rejected record, the record as JSON."""
    return fates.where("rejected IS NOT NULL").select(
        F.lit(table).alias("table"), F.col("rejected").alias("reason"), F.to_json("record").alias("record"))


def expected_books(entries: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """``run_date, token_id`` of the books that a day's catalogue calls for: tokens of unexpired
    open markets with a watched tag."""
    unexpired = entries.where(strict_iso_timestamp("end_date_iso") >= F.col("fetched_at"))
    return (tagged_open_markets(unexpired, tags)
            .select(F.to_date("fetched_at").alias("run_date"), F.explode("tokens.token_id").alias("token_id"))
            .where(blank_to_null(F.col("token_id")).isNotNull()).distinct())


def request_states(expected: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``run_date, token_id, state`` of every token expected or requested on a date.

    ``state`` is received, failed (only failed responses), missing (never requested) or
    unexpected.  All requests of a token and day are merged before they meet the catalogue.
    """
    asked = snapshots.groupBy(book_date("retrieve_time").alias("run_date"), "token_id") \
        .agg(F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("answered"))
    both = expected.withColumn("expected", F.lit(True)).join(asked, ["run_date", "token_id"], "full")
    state = (F.when(F.col("expected").isNull(), "unexpected").when(F.col("answered").isNull(), "missing")
             .when(F.col("answered"), "received").otherwise("failed"))
    return both.select("run_date", "token_id", state.alias("state"))


def book_coverage(states: DataFrame, pages: DataFrame) -> DataFrame:
    """Counts of each state per date with a landed page or a request."""
    dates = pages.select(F.to_date("fetched_at").alias("run_date")).distinct()
    counts = states.groupBy("run_date").agg(
        F.count_if(F.col("state") != "unexpected").alias("expected"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("received", "failed", "missing", "unexpected")])
    return dates.join(counts, "run_date", "full").na.fill(0)


def requests(snapshots: DataFrame) -> DataFrame:
    """``token_id, retrieve_time, answered``: each request once; ``answered`` is 1 if any response was a book."""
    answered = F.coalesce(F.col("status") == 200, F.lit(False)).cast("int")
    return snapshots.groupBy("token_id", "retrieve_time").agg(F.max(answered).alias("answered"))


def book_outages(asked: DataFrame, due_every_s: int = 86_400) -> DataFrame:
    """Gaps of more than ``due_every_s`` between two consecutive books of a token.

    ``failed_runs`` counts the requests in between that brought no book.
    """
    token = Window.partitionBy("token_id").orderBy("retrieve_time")
    in_vain = F.sum(1 - F.col("answered")).over(token.rowsBetween(Window.unboundedPreceding, 0))
    books = asked.withColumn("in_vain", in_vain).where("answered = 1").select(
        "*", F.lag("retrieve_time").over(token).alias("last"), F.lag("in_vain").over(token).alias("before"))
    gap = F.col("retrieve_time") - F.col("last")
    return books.where(gap > due_every_s).select(
        "token_id", F.timestamp_seconds("last").alias("last_book"), F.timestamp_seconds("retrieve_time").alias("next_book"),
        (gap / 3600).alias("hours"), (F.col("in_vain") - F.col("before")).alias("failed_runs"))
