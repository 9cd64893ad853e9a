"""Data-quality checks on the landing tables: keys, integer range, lateness and repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.times import DIGITS

INT64_MAX = 9223372036854775807


def market_key_violations(entries: DataFrame) -> DataFrame:
    """question_ids repeated within one fetch (pages of one UTC date) or NULL."""
    return (entries.groupBy(F.to_date("fetched_at").alias("fetch_date"), "question_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) | F.col("question_id").isNull()))


def book_key_violations(normalized: DataFrame) -> DataFrame:
    """Book keys held by more than one normalised row (or with a NULL part)."""
    key_null = (F.col("token_id").isNull() | F.col("timestamp_unix").isNull()
                | F.col("side").isNull())
    return (normalized.groupBy("token_id", "timestamp_unix", "side")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("retrieve_time").alias("runs"))
            .where((F.col("n") > 1) | key_null))


def contested_snapshots(depth: DataFrame) -> DataFrame:
    """Spot snapshots that can hold a level key twice: others share their pair and time, or a side repeats a price.

    All other snapshots are alone with their keys, so their levels need not be unnested and counted.
    """
    def repeats(side: str) -> Column:
        # Adding 0.0 makes both zeros one price.
        prices = F.transform(side, lambda l: F.try_element_at(l, F.lit(1)).try_cast("double") + F.lit(0.0))
        return F.coalesce(F.size(F.array_distinct(prices)) < F.size(prices), F.lit(False))

    same_time = Window.partitionBy(F.upper(F.trim("currency_pair")), "retrieve_time")
    return (depth.withColumn("_held", F.count(F.lit(1)).over(same_time))
            .where((F.col("_held") > 1) | repeats("bids") | repeats("asks")).drop("_held"))


def spot_key_violations(levels: DataFrame) -> DataFrame:
    """Spot level keys held by more than one level of distinct snapshots."""
    return (levels.withColumn("currency_pair", F.upper(F.trim("currency_pair")))
            .groupBy("currency_pair", "retrieve_time", "side", "price")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def _digit_stats(c: Column) -> list[Column]:
    text = c.cast("string")
    digits = F.when(text.rlike(DIGITS), F.regexp_replace(text, "^0+(?=.)", ""))
    too_long = F.length(digits) > 38
    value = F.when(~too_long, digits.try_cast("decimal(38,0)"))
    return [F.max(value).alias("max_value"),
            F.max(too_long).alias("too_long"),
            F.max(value > F.lit(INT64_MAX).cast("decimal(38,0)")).alias("over")]


def audit_bigint_range(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per audited column, its largest whole-number value and whether some cell
    exceeds the signed 64-bit range.  Cells that are not digits are ignored; a
    digit string longer than 38 digits overflows and leaves ``max_value`` NULL."""
    parts = []
    for table, (df, cols) in tables.items():
        stats = df.agg(*[F.struct(*_digit_stats(F.col(c))).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"`{c}`").alias("s")) for c in cols])
        parts.append(stats.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    too_long = F.coalesce(F.col("s.too_long"), F.lit(False))
    return out.select(
        "table_name", "column_name",
        F.when(~too_long, F.col("s.max_value")).cast("decimal(38,0)").alias("max_value"),
        (too_long | F.coalesce(F.col("s.over"), F.lit(False))).alias("overflow"))


def landing_lag(pages: DataFrame, snapshots: DataFrame, depth: DataFrame,
                late_after_s: int = 3600) -> DataFrame:
    """Rows, late rows and worst lateness per landing table and UTC event date."""
    book_event = F.coalesce(
        F.when(F.col("timestamp").rlike(DIGITS), F.try_multiply(F.col("timestamp").try_cast("bigint"), F.lit(1000))),
        F.col("retrieve_time") * 1_000_000)
    sources = [
        pages.select(F.lit("market_pages").alias("table_name"),
                     F.unix_micros("fetched_at").alias("event_us"), "landed_at"),
        snapshots.select(F.lit("book_snapshots").alias("table_name"),
                         book_event.alias("event_us"), "landed_at"),
        depth.select(F.lit("spot_depth").alias("table_name"),
                     (F.col("retrieve_time") * 1_000_000).alias("event_us"), "landed_at"),
    ]
    rows = sources[0].unionByName(sources[1]).unionByName(sources[2])
    lag_us = F.unix_micros("landed_at") - F.col("event_us")
    rows = rows.select("table_name",
                       F.to_date(F.timestamp_micros("event_us")).alias("event_date"),
                       lag_us.alias("lag_us"))
    worst = F.max("lag_us")
    return (rows.groupBy("table_name", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag_us") > late_after_s * 1_000_000, F.lit(1))).alias("late"),
                 (F.signum(worst) * F.floor(F.abs(worst) / 1_000_000)).cast("bigint")
                 .alias("max_lag_seconds")))


def duplicate_landings(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows over all columns (nested values included) and repeats per table."""
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        parts.append(counts.agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      "distinct_rows",
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                      .alias("repeats"))
