"""Catalogue history: attribute versions per market and day-over-day listing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import blank_to_null
from marketlens.functions.times import iso_to_timestamp
from marketlens.operators.books import first_places
from marketlens.operators.timeline import as_of

ENTRY_ORDER = ["fetched_at", "page_id", "position"]
TRACKED = ["question", "end_date_iso", "accepting_orders", "active", "closed", "archived", "winner"]


def market_history(entries: DataFrame) -> DataFrame:
    """Versions of each market's tracked attributes across catalogue fetches.

    Consecutive entries with equal values (NULL equal to NULL) form one version;
    a return to earlier values opens a new one.  The window runs per question_id,
    whose rows are bounded by the number of fetches that listed it.
    """
    winner = F.try_element_at(F.filter("tokens", lambda t: F.coalesce(t["winner"], F.lit(False))),
                              F.lit(1))["outcome"]
    rows = entries.select("question_id", "fetched_at", "page_id", "position",
                          *[c for c in TRACKED if c != "winner"], winner.alias("winner"))
    order = [F.col("fetched_at"), F.col("page_id"), F.col("position")]
    w = Window.partitionBy("question_id").orderBy(*order)
    state = F.struct(*TRACKED)
    rows = rows.withColumn("_changed", F.coalesce(~state.eqNullSafe(F.lag(state).over(w)), F.lit(True)))
    rows = rows.withColumn("version", F.sum(F.col("_changed").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = (rows.where("_changed")
                .select("question_id", "version", F.col("fetched_at").alias("valid_from"), *TRACKED))
    wv = Window.partitionBy("question_id").orderBy("version")
    return versions.select("question_id", F.col("version").cast("int").alias("version"),
                           "valid_from", F.lead("valid_from").over(wv).alias("valid_to"), *TRACKED)


def catalogue_changes(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Markets listed, added and dropped between consecutive daily fetches.

    Each (question, fetch date) row learns the question's previous and next listed
    dates from a window per question; a small calendar of fetch dates gives each
    date its neighbours.  Nothing compares whole fetches pairwise.
    """
    dates = pages.select(F.to_date("fetched_at").alias("fetch_date")).distinct()
    cal = dates.select(
        "fetch_date",
        F.lag("fetch_date").over(Window.orderBy("fetch_date")).alias("prev_fetch"),
        F.lead("fetch_date").over(Window.orderBy("fetch_date")).alias("next_fetch"))
    listed = (entries.where(F.col("question_id").isNotNull())
              .select(F.to_date("fetched_at").alias("fetch_date"), "question_id").distinct())
    wq = Window.partitionBy("question_id").orderBy("fetch_date")
    listed = (listed.withColumn("prev_listed", F.lag("fetch_date").over(wq))
              .withColumn("next_listed", F.lead("fetch_date").over(wq))
              .join(F.broadcast(cal), "fetch_date"))
    added = ~F.coalesce(F.col("prev_listed") == F.col("prev_fetch"), F.lit(False))
    per_date = listed.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("listed"), F.count(F.when(added, F.lit(1))).alias("added"))
    dropped = (listed.where(F.col("next_fetch").isNotNull()
                            & ~F.coalesce(F.col("next_listed") == F.col("next_fetch"), F.lit(False)))
               .groupBy(F.col("next_fetch").alias("fetch_date"))
               .agg(F.count(F.lit(1)).alias("removed")))
    return (dates.join(per_date, "fetch_date", "left").join(dropped, "fetch_date", "left")
            .select("fetch_date",
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


def resolutions(entries: DataFrame) -> DataFrame:
    """``question_id, end, winner, tokens`` of questions whose last entry has exactly one winning token.

    ``winner`` is that token's outcome, ``end`` the entry's end date.
    """
    last = (entries.where(blank_to_null(F.col("question_id")).isNotNull()).groupBy("question_id")
            .agg(F.max_by(F.struct("end_date_iso", "tokens"), F.struct(*ENTRY_ORDER)).alias("last")))
    won = F.filter("last.tokens", lambda t: F.coalesce(t["winner"], F.lit(False)))
    return last.where(F.size(won) == 1).select(
        "question_id", iso_to_timestamp(F.col("last.end_date_iso")).alias("end"), won[0]["outcome"].alias("winner"),
        F.col("last.tokens").alias("tokens"))


LISTED = ["question_id", "question", "tags", "end_date_iso", "accepting_orders", "closed"]


def books_as_listed(series: DataFrame, entries: DataFrame) -> DataFrame:
    """Every book with the market attributes that the catalogue showed at that moment.

    ``series`` has one row per token and book time.  A book's listing is the last
    entry fetched by then that has its token; books before the first listing, and
    those without a token id, give no row.
    """
    listings = entries.select(*ENTRY_ORDER, *LISTED, F.explode(first_places()).alias("token")).select(
        F.col("token.token_id").alias("token_id"), *ENTRY_ORDER, *LISTED, F.col("token.outcome").alias("outcome"))
    books = series.where(blank_to_null(F.col("token_id")).isNotNull() & F.col("book_time").isNotNull()) \
        .select("token_id", "book_time", "best_bid", "best_ask", "mid")
    found = as_of(books, listings, ["token_id"], "book_time", F.col("fetched_at"), "listing", ["page_id", "position"])
    return found.where("listing IS NOT NULL").select(
        "token_id", "book_time", F.col("listing.fetched_at").alias("listed_at"), "listing.question_id", "listing.question",
        "listing.outcome", *[f"listing.{c}" for c in LISTED[2:]], "best_bid", "best_ask", "mid")
