"""Presentation of report tables: display names, UTC time text and formatted numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display names of the columns each report shows, in their order.
MOVER_LABELS = {
    "question_id": "Question ID",
    "question": "Question",
    "token_id": "token_id",
    "tags": "Tags",
    "outcome": "Outcome",
    "current_price": "Current Trading Price ($)",
    "prev_list_price": "Previous Trading Price ($)",
    "price_change": "Price Change ($)",
    "pct_change": "Price Change (%)",
}
REPORT_LABELS = {
    "arbitrage_opportunities": {
        "question": "Question",
        "tags": "Tags",
        "yes_price": "Yes Price",
        "no_price": "No Price",
        "guaranteed_profit_percentage": "Guaranteed Profit %",
    },
    "top_gainers": MOVER_LABELS,
    "top_losers": MOVER_LABELS,
    "top_absolute_movers": MOVER_LABELS,
    "widest_spreads": {
        "question": "Question",
        "outcome": "Outcome",
        "tags": "Tags",
        "ask_price": "Ask Price",
        "bid_price": "Bid Price",
        "spread": "Spread ($)",
        "spread_pct": "Spread (%)",
        "bid_shares": "# of Bid Shares (Volume)",
        "ask_shares": "# of Ask Shares (Volume)",
    },
    "closing_by_tag": {
        "question": "Question",
        "tag": "Tags",
        "market_end_date": "Market End Date",
        "hours_until_close": "Hours until Market Close",
    },
}


def number_text(c: Column) -> Column:
    """A number rounded to 6 decimals in its shortest form with a fraction digit, never an exponent."""
    text = F.regexp_replace(F.format_string("%.6f", F.round(c, 6)), r"(\.\d+?)0+\z", "$1")
    return F.when(c.isNotNull(), F.when(text == "-0.0", F.lit("0.0")).otherwise(text))


def cell_text(name: str, kind: str) -> Column:
    """A report column as display text; NULL stays NULL."""
    c = F.col(name)
    if kind == "timestamp":
        return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))
    if kind == "array":
        return F.array_join(c, ", ")
    if name in ("yes_price", "no_price"):
        return F.when(c.isNotNull(), F.format_string("%.3f", c))
    if name == "guaranteed_profit_percentage":
        return F.when(c.isNotNull(), F.format_string("%.2f%%", c))
    return number_text(c) if kind in ("double", "float") else c.cast("string")


def report_cells(reports: dict[str, DataFrame]) -> DataFrame:
    """``report, rank, label, value`` of every shown cell of ranked reports, named as in ``REPORT_LABELS``."""
    def cells(name: str, df: DataFrame) -> DataFrame:
        kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
        shown = F.array(*[F.struct(F.lit(label).alias("label"), cell_text(c, kinds[c]).alias("value"))
                          for c, label in REPORT_LABELS[name].items()])
        return df.select(F.lit(name).alias("report"), F.col("rank").cast("int").alias("rank"), F.inline(shown))

    return reduce(DataFrame.unionByName, [cells(name, df) for name, df in reports.items()])
