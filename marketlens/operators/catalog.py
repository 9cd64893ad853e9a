"""Catalogue selections: open markets with watched tags and the tokens to poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_open_markets(markets: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """Markets accepting orders (NULL is not) with a whole tag equal to one of ``tags``,
    ignoring case; ``active`` and ``closed`` are not consulted."""
    wanted = F.array(*[F.lit(t.lower()) for t in tags])
    has_tag = F.exists("tags", lambda t: F.array_contains(wanted, F.lower(t)))
    return markets.where(F.coalesce(F.col("accepting_orders"), F.lit(False))
                         & F.coalesce(has_tag, F.lit(False)))


def open_token_ids(markets: DataFrame) -> DataFrame:
    """Distinct (question_id, token_id) whose books the next run requests; blank ids left out."""
    return (markets.select("question_id", F.explode("tokens.token_id").alias("token_id"))
            .where(F.col("token_id").isNotNull() & (F.col("token_id") != ""))
            .distinct())
